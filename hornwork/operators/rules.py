"""Rule tables: ``rule_id, rule_type, head, body1, body2``, with predicates as names or ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.functions.shapes import TWO_ATOM_TYPES, has_two_atoms, get_join_side
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table, store

HEAD_PREDICATE = ["head"]
BODY_PREDICATES = ["body1", "body2"]
RULE_PREDICATES = HEAD_PREDICATE + BODY_PREDICATES
RULE_COLUMNS = ["rule_id", "rule_type", *RULE_PREDICATES]
BODY_COLUMNS = ["rule_type", *BODY_PREDICATES]
COUNT_COLUMNS = ["support", "n_predictions"]

# A candidate rule's id is rule_type * RULE_IDS_PER_TYPE + line_no.
RULE_IDS_PER_TYPE = 100_000_000
_MAX_RULES_FOR_NAME_LIST = 5000


@dataclass(frozen=True)
class RuleSet:
    """Materialized rules with size statistics, ready to be joined to facts.

    Rules with the same body share a ``body_id``, the lowest of their ids, so that the body is
    evaluated only once. Rules that have a ``confidence`` also get a ``priority``, their rank among
    rules with the same head: 1 is the most confident, and ties go to the lowest ``rule_id``.
    ``needs_join`` is false if the set is known to contain only one-atom rules, and ``only_joins`` is
    true if it is known to contain only two-atom rules.
    """

    table: Table
    needs_join: bool
    only_joins: bool = False

    @classmethod
    def of(cls, rules: Rules) -> RuleSet:
        """Build a rule set from a DataFrame; an existing rule set is returned unchanged."""
        if isinstance(rules, RuleSet):
            return rules
        rules = rules.withColumn("body2", F.when(has_two_atoms(), F.col("body2")))
        rules = rules.withColumn(
            "body_id", F.min("rule_id").over(Window.partitionBy(*BODY_COLUMNS))
        )
        if "confidence" in rules.columns:
            priority_window = Window.partitionBy("head").orderBy(
                F.desc("confidence"), "rule_id"
            )
            rules = rules.withColumn("priority", F.row_number().over(priority_window))
        table = store(rules, n_joins=F.count_if(has_two_atoms()))
        n_joins = table.metrics["n_joins"]
        return cls(table, needs_join=n_joins > 0, only_joins=n_joins == table.n_rows)

    @property
    def df(self) -> DataFrame:
        """The underlying rules DataFrame."""
        return self.table.df

    def with_two_atoms(self) -> RuleSet:
        """Filter to the two-atom rules (types 3 to 6)."""
        return RuleSet(
            self.table.where(has_two_atoms()), self.needs_join, only_joins=True
        )

    def of_type(self, rule_type: int) -> RuleSet:
        """Filter to the rules of the given type."""
        filtered = self.table.where(F.col("rule_type") == rule_type)
        is_two_atom_type = rule_type in TWO_ATOM_TYPES
        return RuleSet(
            filtered, self.needs_join and is_two_atom_type, only_joins=is_two_atom_type
        )

    def select(self, *columns: Column | str) -> Table:
        """Select columns from the rules. ``pred`` is available as an alias for ``head``."""
        return self.table.derive(
            self.df.withColumn("pred", F.col("head")).select(*columns)
        )

    def bodies(self) -> Table:
        """Return the distinct rule bodies as ``body_id, rule_type, body1, body2``."""
        return self.table.where(F.col("rule_id") == F.col("body_id")).select(
            "body_id", *BODY_COLUMNS
        )

    def atoms(self) -> Table:
        """Return ``body_id, rule_type, atom, pred, side`` for both atoms of every two-atom body."""
        atoms = [
            F.struct(
                F.lit(atom).alias("atom"),
                F.col(f"body{atom}").alias("pred"),
                get_join_side(atom).alias("side"),
            )
            for atom in (1, 2)
        ]
        bodies = self.with_two_atoms().bodies()
        return bodies.derive(
            bodies.df.select("body_id", "rule_type", F.inline(F.array(*atoms))), 2
        )

    def predicates(self, roles: Sequence[str] = RULE_PREDICATES) -> Table:
        """Return one ``pred`` row per rule for each column in ``roles``."""
        exploded = self.df.select(F.explode(F.array(*roles)).alias("pred"))
        return self.table.derive(exploded, len(roles))

    def relevant(
        self, df: DataFrame, roles: Sequence[str] = RULE_PREDICATES
    ) -> DataFrame:
        """Filter ``df`` to rows whose ``pred`` is used by some rule in one of the ``roles``.

        Small rule sets use an ``isin`` filter, which Spark pushes down to the scan.
        """
        used_predicates = self.predicates(roles)
        if self.table.n_rows > _MAX_RULES_FOR_NAME_LIST:
            return balanced_join(df, used_predicates.distinct(), "pred", "left_semi")
        predicate_names = (
            used_predicates.df.toArrow()["pred"].drop_null().unique().to_pylist()
        )
        return df.where(F.col("pred").isin(sorted(predicate_names)))


Rules = RuleSet | DataFrame


def as_rules_df(rules: Rules) -> DataFrame:
    """Return the rules as a DataFrame, unwrapping a :class:`RuleSet` if needed."""
    return rules.df if isinstance(rules, RuleSet) else rules


def assign_rule_ids(rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` from ``rule_type`` and ``line_no``, so duplicate lines get distinct ids."""
    rule_id = F.col("rule_type").cast("long") * RULE_IDS_PER_TYPE + F.col("line_no")
    return rules.withColumn("rule_id", rule_id)


def with_confidence(stats: DataFrame) -> DataFrame:
    """Add ``confidence`` as ``support / n_predictions``, or null if there are no predictions."""
    return stats.withColumn("confidence", F.try_divide("support", "n_predictions"))


def is_tautology() -> Column:
    """Return a condition that is true for rules whose head is identical to their body."""
    return (F.col("rule_type") == 1) & (F.col("head") == F.col("body1"))


def filter_applicable_rules(rules: DataFrame, predicates: DataFrame) -> DataFrame:
    """Keep the rules whose body predicates are all in ``predicates``. Heads are not checked."""
    available_predicates = predicates.select(F.col("pred").alias("in_use"))
    last_body_pred = F.when(has_two_atoms(), F.col("body2")).otherwise(F.col("body1"))
    for body_pred in (F.col("body1"), last_body_pred):
        rules = rules.join(
            available_predicates, body_pred == F.col("in_use"), "left_semi"
        )
    return rules
