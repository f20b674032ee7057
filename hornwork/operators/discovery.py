"""Rule discovery for when no candidate rules are provided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ, get_join_side
from hornwork.operators.facts import to_edges
from hornwork.operators.profiling import ENTITY_POSITION_KEY, degrees, predicate_sizes
from hornwork.operators.pruning import join_size, join_body_atoms
from hornwork.operators.rules import (
    BODY_COLUMNS,
    COUNT_COLUMNS,
    RULE_PREDICATES,
    is_tautology,
)
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import materialize, store


def generate_schema_candidates(facts: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return ``rule_type, head, body1, body2, n_derivations`` for well-typed rules with derivations.

    A rule is well typed if its predicates' declarations assign the same class to both occurrences of
    each variable. Only bodies that occur in the facts are type-checked, not every predicate pair.
    """
    schema = store(declarations)
    declared_facts = balanced_join(
        facts, schema.select("pred").distinct(), "pred", "left_semi"
    )
    entity_degrees = materialize(degrees(declared_facts))
    # As an edge, a declaration has the class on `side` in `entity` and the opposite class in `other`.
    type_edges = to_edges(schema.df.toDF("pred", SUBJ, OBJ)).select(
        *ENTITY_POSITION_KEY, "other"
    )

    one_atom_df = entity_degrees.groupBy("pred", "side").agg(
        F.sum("degree").alias("n_derivations")
    )
    one_atom_df = one_atom_df.join(
        type_edges.toDF("pred", "side", "domain", "range"), ["pred", "side"]
    )
    one_atom_df = one_atom_df.withColumn(
        "rule_type", F.when(F.col("side") == SUBJ, 1).otherwise(2)
    )

    two_atom_df = (
        join_body_atoms(entity_degrees)
        .groupBy(*BODY_COLUMNS)
        .agg(F.sum(join_size()).alias("n_derivations"))
    )
    two_atom_df = two_atom_df.withColumn(
        "n_derivations", F.col("n_derivations").try_cast("long")
    )
    two_atom_df = (
        two_atom_df.withColumns({"side1": get_join_side(1), "side2": get_join_side(2)})
        .join(type_edges.toDF("body1", "side1", "via", "domain"), ["body1", "side1"])
        .join(
            type_edges.toDF("body2", "side2", "via", "range"), ["body2", "side2", "via"]
        )
    )
    bodies = one_atom_df.withColumnRenamed("pred", "body1").unionByName(
        two_atom_df, allowMissingColumns=True
    )
    heads = schema.select(F.col("pred").alias("head"), "domain", "range")
    return (
        balanced_join(bodies, heads, ["domain", "range"])
        .where(~is_tautology())
        .select("rule_type", *RULE_PREDICATES, "n_derivations")
        .distinct()
    )


def discover_one_atom_rules(facts: DataFrame) -> DataFrame:
    """Return ``rule_type, head, body1, support, n_predictions`` for every supported one-atom rule.

    A rule is supported by two facts about the same two entities, so the facts are self-joined on
    their unordered entity pair. Each join key has at most two facts per predicate.
    """
    subj, obj = F.col(SUBJ), F.col(OBJ)
    direction = F.when(subj < obj, 1).when(subj > obj, -1).otherwise(0)
    edges = facts.select(F.least(subj, obj), F.greatest(subj, obj), "pred", direction)
    matched = edges.toDF("low", "high", "head", "head_way").join(
        edges.toDF("low", "high", "body1", "body_way").hint("merge"), ["low", "high"]
    )
    relative_direction = F.col("head_way") * F.col("body_way")
    support_counts = matched.groupBy("head", "body1").agg(
        F.array(
            F.count_if(relative_direction >= 0), F.count_if(relative_direction <= 0)
        ).alias("by_type")
    )
    return (
        support_counts.select(
            "head", "body1", F.posexplode("by_type").alias("index", "support")
        )
        .withColumn("rule_type", F.col("index") + 1)
        .where((F.col("support") > 0) & ~is_tautology())
        .join(predicate_sizes(facts).toDF("body1", "n_predictions"), "body1")
        .select("rule_type", "head", "body1", *COUNT_COLUMNS)
    )
