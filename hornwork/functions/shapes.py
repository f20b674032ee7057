"""Column expressions for the six rule types.

With head ``h``, ``q`` as body1 and ``r`` as body2, ``h(x, y)`` follows from::

    1  q(x, y)             4  q(x, z), r(z, y)
    2  q(y, x)             5  q(z, x), r(y, z)
    3  q(z, x), r(z, y)    6  q(x, z), r(y, z)

The two-atom types differ only in which side of each atom holds the join entity ``z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJ = "subj"
OBJ = "obj"

ONE_ATOM_TYPES = (1, 2)
TWO_ATOM_TYPES = (3, 4, 5, 6)
RULE_TYPES = ONE_ATOM_TYPES + TWO_ATOM_TYPES

# Maps each body atom (1 or 2) to the rule types in which its subject is the join entity.
_JOINS_ON_SUBJECT = {1: (3, 5), 2: (3, 4)}


def has_two_atoms() -> Column:
    """Return whether the row's ``rule_type`` has two body atoms."""
    return F.expr(f"rule_type >= {TWO_ATOM_TYPES[0]}")


def get_join_side(atom: int) -> Column:
    """Return the side of atom 1 or 2 that holds the join entity for the row's ``rule_type``."""
    return F.expr(f"if(rule_type IN {_JOINS_ON_SUBJECT[atom]}, '{SUBJ}', '{OBJ}')")


def rule_type_for_join_sides(side1: Column, side2: Column) -> Column:
    """Return the two-atom rule type that joins on the given sides."""
    return F.lit(3) + (side1 == OBJ).cast("int") + 2 * (side2 == OBJ).cast("int")


def opposite_side(side: Column) -> Column:
    """Map ``subj`` to ``obj`` and vice versa."""
    return F.when(side == SUBJ, OBJ).otherwise(SUBJ)


def entity_columns_by_side(entity_col: str, opposite_col: str) -> dict[str, Column]:
    """Map the given column names to the entities on the row's ``side`` and the opposite side."""
    return {
        entity_col: F.expr(f"if(side = '{SUBJ}', subj, obj)"),
        opposite_col: F.expr(f"if(side = '{SUBJ}', obj, subj)"),
    }


def ends(first_col: str, second_col: str, swap: str) -> list[Column]:
    """Alias two columns as ``subj`` and ``obj``, swapped where the SQL condition ``swap`` holds."""
    return [
        F.expr(f"if({swap}, {second_col}, {first_col}) AS subj"),
        F.expr(f"if({swap}, {first_col}, {second_col}) AS obj"),
    ]


def premise(atom: int) -> Column:
    """Return the fact matching atom 1 or 2 of a derivation as a ``(pred, subj, obj)`` struct.

    Requires the rule definition columns, the predicted ``subj`` and ``obj``, and ``via``.
    The second premise of a one-atom rule is null.
    """
    pred = F.col(f"body{atom}").alias("pred")
    head_col = SUBJ if atom == 1 else OBJ
    two_atom_premise = F.struct(
        pred, *ends(head_col, "via", swap=f"rule_type IN {_JOINS_ON_SUBJECT[atom]}")
    )
    if atom == 2:
        return F.when(has_two_atoms(), two_atom_premise)
    one_atom_premise = F.struct(pred, *ends(SUBJ, OBJ, swap="rule_type = 2"))
    return F.when(has_two_atoms(), two_atom_premise).otherwise(one_atom_premise)
