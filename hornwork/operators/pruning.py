"""Compute join sizes of two-atom rules from degrees alone, and prune rules whose joins explode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import (
    TWO_ATOM_TYPES,
    get_join_side,
    rule_type_for_join_sides,
)
from hornwork.operators.profiling import degrees
from hornwork.operators.rules import BODY_COLUMNS, BODY_PREDICATES, Rules, RuleSet
from hornwork.plans.joins import balanced_join, prefilter_by_keys


def join_body_atoms(
    entity_positions: DataFrame, rules: RuleSet | None = None
) -> DataFrame:
    """Self-join entity positions on the entity, returning ``rule_type, body1, body2, via``.

    ``entity_positions`` has one row per ``pred, side, entity``, like degrees and hubs; its other
    columns are returned for both atoms, suffixed 1 and 2. An entity has at most two such rows per
    predicate regardless of its degree, so the cost of even the hottest key is bounded by the number
    of predicates. If ``rules`` is given, only their bodies are kept, with their ``body_id``.
    """
    entity_positions = entity_positions.withColumn(
        "hash", F.xxhash64(F.col("pred").cast("string"), "side")
    )
    columns_to_suffix = entity_positions.drop("pred", "entity").columns
    left, right = (
        entity_positions.select(
            F.col("entity").alias("via"),
            F.col("pred").alias(f"body{atom}"),
            *[F.col(column).alias(f"{column}{atom}") for column in columns_to_suffix],
        )
        for atom in (1, 2)
    )
    atom_pairs = left.join(right.hint("merge"), "via")
    if rules is not None:
        atom_pairs = _prefilter_bodies(atom_pairs, rules)
    atom_pairs = atom_pairs.withColumn(
        "rule_type", rule_type_for_join_sides(F.col("side1"), F.col("side2"))
    )
    atom_pairs = atom_pairs.drop("side1", "side2", "hash1", "hash2")
    return (
        atom_pairs
        if rules is None
        else balanced_join(atom_pairs, rules.bodies(), BODY_COLUMNS)
    )


def _prefilter_bodies(atom_pairs: DataFrame, rules: RuleSet) -> DataFrame:
    """Prefilter atom pairs by body hash: most match no rule, and hashes compare faster than names."""
    hash_columns = {
        f"hash{atom}": F.xxhash64(
            F.col(f"body{atom}").cast("string"), get_join_side(atom)
        )
        for atom in (1, 2)
    }
    combined_hash = F.expr("hash1 ^ shiftrightunsigned(hash2, 1)").alias("both")
    bodies = rules.bodies()
    body_hashes = bodies.derive(
        bodies.df.withColumns(hash_columns).select(combined_hash)
    )
    return prefilter_by_keys(
        atom_pairs.select("*", combined_hash), body_hashes, ["both"]
    ).drop("both")


def join_size() -> Column:
    """Return the derivation count ``degree1 * degree2``, as a decimal since it can exceed 64 bits."""
    return F.col("degree1").cast("decimal(18, 0)") * F.col("degree2").cast(
        "decimal(18, 0)"
    )


def flag_pruned_rules(rules: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add ``pruned``, ``n_shared_hubs`` and ``first_hub`` to each rule.

    A shared hub is an entity that is a hub in both atoms, which makes the join quadratic.
    One shared hub prunes the whole rule; hubs in only one atom do not cause pruning.
    """
    shared_hub_stats = (
        join_body_atoms(hubs)
        .groupBy(*BODY_COLUMNS)
        .agg(F.count("*").alias("n_shared_hubs"), F.min("via").alias("first_hub"))
    )
    rules_with_stats = rules.join(shared_hub_stats, BODY_COLUMNS, "left").fillna(
        0, "n_shared_hubs"
    )
    return rules_with_stats.withColumn("pruned", F.col("n_shared_hubs") > 0)


def prune_rules(rules: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the rules that have no shared hub. One-atom rules are always kept."""
    pruned_bodies = join_body_atoms(hubs).select(*BODY_COLUMNS).distinct()
    return rules.join(pruned_bodies, BODY_COLUMNS, "left_anti").select(*rules.columns)


def compute_join_costs(facts: DataFrame, rules: Rules) -> DataFrame:
    """Compute the exact join size of each two-atom rule without running the join.

    Adds ``n_join_entities``, ``n_derivations``, ``worst_entity`` (the entity with the most
    derivations) and ``needed_limit`` (the lowest hub limit that keeps the rule).
    ``n_derivations`` is null if it overflows 64 bits.
    """
    rules = RuleSet.of(rules).with_two_atoms()
    atom_pairs = join_body_atoms(degrees(rules.relevant(facts, BODY_PREDICATES)), rules)
    n_derivations = join_size()
    costs = atom_pairs.groupBy("body_id").agg(
        F.count("*").alias("n_join_entities"),
        F.sum(n_derivations).alias("n_derivations"),
        F.min(F.struct(-n_derivations, "via"))["via"].alias("worst_entity"),
        F.max(F.least("degree1", "degree2")).alias("needed_limit"),
    )
    return (
        rules.df.join(costs, "body_id", "left")
        .fillna(0, ["n_join_entities", "n_derivations", "needed_limit"])
        .withColumn("n_derivations", F.col("n_derivations").try_cast("long"))
    )


def sweep_hub_limits(costs: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count kept rules, pruned rules and kept derivations per hub limit and two-atom rule type.

    ``costs`` is the result of :func:`compute_join_costs`.
    """
    rule_types = costs.sparkSession.range(1).select(
        F.explode(F.lit(list(TWO_ATOM_TYPES))).alias("rule_type")
    )
    is_kept = F.col("needed_limit") <= F.col("max_degree")
    return (
        costs.unionByName(rule_types, allowMissingColumns=True)
        .withColumn("max_degree", F.explode(F.lit(list(limits))))
        .groupBy("max_degree", "rule_type")
        .agg(
            F.count_if(is_kept).alias("n_kept"),
            F.count_if(~is_kept).alias("n_pruned"),
            F.sum(F.when(is_kept, F.col("n_derivations")).otherwise(0)).alias(
                "n_derivations"
            ),
        )
    )
