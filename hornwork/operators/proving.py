"""Goal-directed evaluation: find the rules that predict a given set of triples.

Cost scales with the goals and their neighbourhoods rather than the size of the rules' joins, so it
stays feasible for rules with too many predictions to enumerate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import (
    has_two_atoms,
    get_join_side,
    opposite_side,
    premise,
)
from hornwork.operators.facts import TRIPLE_COLUMNS, to_edges
from hornwork.operators.profiling import ENTITY_POSITION_KEY
from hornwork.operators.rules import BODY_COLUMNS, BODY_PREDICATES, Rules, RuleSet
from hornwork.plans.joins import lookup_values, balanced_join, prefilter_by_keys
from hornwork.plans.scratch import Table, store

_GOAL_KEY = ["rule_id", *TRIPLE_COLUMNS]
# Endpoints up to this degree are cheap enough to start from without knowing their exact degree.
_LOW_DEGREE_THRESHOLD = 4


def prove_goals(
    goals: DataFrame, facts: DataFrame, rules: Rules, flags: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_id, pred, subj, obj, n_derivations`` for each goal and rule that predicts it.

    ``goals`` must contain distinct triples. ``flags`` names boolean columns of ``facts`` that each
    select a subgraph. In the result, a flag is true if its subgraph alone yields the prediction.
    """
    rules = RuleSet.of(rules)
    goal_rules = store(
        balanced_join(goals, rules.select("rule_id", "pred", *BODY_COLUMNS), "pred")
    )
    relevant_facts = rules.relevant(facts, BODY_PREDICATES)

    partial_matches = _match_first_premises(
        goal_rules.where(has_two_atoms()), relevant_facts
    )
    remaining_premise = F.when(F.col("backwards"), premise(1)).otherwise(premise(2))
    one_atom_defaults = {"via": F.lit(None), **dict.fromkeys(flags, F.lit(True))}
    one_atom_goals = goal_rules.df.where(~has_two_atoms()).withColumns(
        one_atom_defaults
    )
    pending_premises = store(
        partial_matches.select(*_GOAL_KEY, *flags, remaining_premise.alias("premise"))
        .unionByName(
            one_atom_goals.select(*_GOAL_KEY, *flags, premise(1).alias("premise"))
        )
        .select(F.struct(*_GOAL_KEY, *flags).alias("goal"), "premise.*")
    )
    return (
        balanced_join(relevant_facts, pending_premises, TRIPLE_COLUMNS)
        .groupBy(*[F.col("goal")[column].alias(column) for column in _GOAL_KEY])
        .agg(
            F.count("*").alias("n_derivations"),
            *[
                F.bool_or(F.col(flag) & F.col("goal")[flag]).alias(flag)
                for flag in flags
            ],
        )
    )


def _match_first_premises(goal_rules: Table, facts: DataFrame) -> DataFrame:
    """Expand each goal from its lower-degree endpoint to every candidate join entity ``via``.

    ``backwards`` is true for rows that start from the goal's object, in the second atom.
    """
    subj_key, obj_key = _place(1), _place(2)
    endpoints = goal_rules.derive(
        goal_rules.df.select(F.inline(F.array(subj_key, obj_key))), growth=2
    )
    endpoint_degrees = (
        prefilter_by_keys(to_edges(facts), endpoints, ENTITY_POSITION_KEY)
        .groupBy(*ENTITY_POSITION_KEY)
        .count()
    )
    endpoint_degrees = endpoint_degrees.select(
        F.struct(*ENTITY_POSITION_KEY).alias("place"), "count"
    )
    high_degrees = store(endpoint_degrees.where(F.col("count") > _LOW_DEGREE_THRESHOLD))

    starts_from_obj = F.expr("coalesce(size1, 0) > coalesce(size2, 0)")
    start_points = lookup_values(
        goal_rules.df, high_degrees, size1=subj_key, size2=obj_key
    ).select(
        F.struct(*_GOAL_KEY, *BODY_COLUMNS, starts_from_obj.alias("backwards")).alias(
            "attempt"
        ),
        F.when(starts_from_obj, obj_key).otherwise(subj_key).alias("place"),
    )
    start_points = start_points.select("attempt", "place.*")
    start_points = (
        goal_rules.derive(start_points, growth=2)
        if high_degrees.is_small
        else store(start_points)
    )
    matched_edges = balanced_join(to_edges(facts), start_points, ENTITY_POSITION_KEY)
    passthrough_columns = [
        column for column in facts.columns if column not in TRIPLE_COLUMNS
    ]
    return matched_edges.select(
        "attempt.*", F.col("other").alias("via"), *passthrough_columns
    )


def _place(atom: int) -> Column:
    """Build the ``pred, side, entity`` key of the goal's subject (atom 1) or object (atom 2)."""
    return F.struct(
        F.col(f"body{atom}").alias("pred"),
        opposite_side(get_join_side(atom)).alias("side"),
        F.col("subj" if atom == 1 else "obj").alias("entity"),
    )
