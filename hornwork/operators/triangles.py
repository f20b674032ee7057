"""Mine all two-atom rules with sufficient support without enumerating every body's derivations.

Support is computed from the graph's triangles, and prediction counts mostly from degrees. Each fact
is represented as two *edges*, one per direction: ``entity, position, other``. Entities are numbered
by ascending degree. A position is twice the predicate ID, plus one on the object side. A rule body
is then a pair of positions, ``first`` and ``second``, of its join entity.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ, rule_type_for_join_sides
from hornwork.operators.encoding import translate
from hornwork.operators.facts import to_edges
from hornwork.operators.profiling import distinct_predicates
from hornwork.operators.rules import COUNT_COLUMNS, RULE_PREDICATES
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import lookup_values, balanced_join, pairing_join
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import Table, materialize, measure_table, store
from hornwork.settings import MAX_DEGREE, MIN_SUPPORT

_BODY_POSITIONS = ["first", "second"]


def discover_two_atom_rules(
    facts: DataFrame, min_support: int = MIN_SUPPORT, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Return the type, predicates and counts of every unpruned rule that meets ``min_support``."""
    spark = facts.sparkSession
    entity_degrees = to_edges(facts).groupBy("entity").count()
    predicates, ranks = run_concurrently(
        spark,
        lambda: store(
            distinct_predicates(facts).withColumn("id", F.monotonically_increasing_id())
        ),
        lambda: measure_table(
            number_rows(entity_degrees, ["count", "entity"], "rank").drop("count")
        ),
    )
    encoded_facts = materialize(
        translate(translate(facts, ["pred"], predicates), [SUBJ, OBJ], ranks)
    )
    position = F.col("pred") * 2 + (F.col("side") == OBJ).cast("int")
    edges = to_edges(encoded_facts).select(
        "entity", position.alias("position"), "other"
    )

    degrees = edges.groupBy("entity", "position").agg(F.count("*").alias("degree"))
    degrees, derivations = run_concurrently(
        spark,
        lambda: store(degrees.where(F.col("degree") > min(1, max_degree))),
        lambda: _find_supporting_derivations(edges),
    )
    hubs = degrees.df.where(F.col("degree") > max_degree).drop("degree")
    pruned_bodies = hubs.toDF("entity", "first").join(
        hubs.toDF("entity", "second"), "entity"
    )
    supported_rules = store(
        balanced_join(
            derivations,
            store(pruned_bodies.select(*_BODY_POSITIONS).distinct()),
            _BODY_POSITIONS,
            "left_anti",
        )
        .distinct()
        .groupBy("head", *_BODY_POSITIONS)
        .agg(F.count("*").alias("support"))
        .where(F.col("support") >= min_support)
        # Swapping a body's positions does not change its prediction count, so compute it once.
        .withColumns(
            {"low": F.least(*_BODY_POSITIONS), "high": F.greatest(*_BODY_POSITIONS)}
        )
    )
    counts = _count_distinct_pairs(
        edges, degrees, supported_rules.select("low", "high").distinct()
    )
    stats = supported_rules.df.join(counts, ["low", "high"]).select(
        rule_type_for_join_sides(_position_side("first"), _position_side("second")),
        *[F.shiftright(position_col, 1) for position_col in ["head", *_BODY_POSITIONS]],
        *COUNT_COLUMNS,
    )
    stats = stats.toDF("rule_type", *RULE_PREDICATES, *COUNT_COLUMNS)
    return translate(stats, RULE_PREDICATES, predicates.select("id", "pred"))


def _position_side(position_col: str) -> Column:
    return F.when(F.col(position_col) % 2 == 0, SUBJ).otherwise(OBJ)


def _find_supporting_derivations(edges: DataFrame) -> DataFrame:
    """Return ``head, first, second, subj, obj`` for each derivation of a known fact.

    Each such derivation is a triangle, possibly with repeated vertices. Triangles are enumerated
    from their lowest-ranked vertex ``a``. An entity has few higher-ranked neighbours (at most the
    square root of twice the number of facts), so hubs do not cause quadratic work.
    """
    adjacency = store(
        edges.where(F.col("entity") <= F.col("other"))
        .groupBy("entity", "other")
        .agg(
            F.collect_list("position").alias("own"),
            F.collect_list(F.col("position").bitwiseXOR(1)).alias("across"),
        )
    )

    def alias_adjacency(low: str, high: str) -> Table:
        """Rename the columns so ``low + high`` holds the positions of ``low``, and vice versa."""
        return adjacency.derive(adjacency.df.toDF(low, high, low + high, high + low))

    def build_derivation_expr(x: str, y: str, z: str) -> str:
        """Build SQL for one vertex ordering's derivation; NULL if equal vertices duplicate it."""
        conditions = [f"{u} != {v}" for u, v in combinations((x, y, z), 2) if u > v]
        fields = f"{x} AS subj, {y} AS obj, {x + y} AS heads, {z + x} AS firsts, {z + y} AS seconds"
        return f"if({' AND '.join(['true', *conditions])}, struct({fields}), NULL)"

    neighbour_counts = adjacency.df.groupBy("entity").count()
    key_sizes = neighbour_counts.selectExpr(
        "entity AS a", "`count` AS n_left", "`count` AS n_right"
    )
    wedges = pairing_join(
        alias_adjacency("a", "b").df, alias_adjacency("a", "c"), ["a"], sizes=key_sizes
    ).where("b <= c")
    derivation_exprs = ", ".join(
        build_derivation_expr(*vertices) for vertices in permutations("abc")
    )
    return (
        balanced_join(wedges, alias_adjacency("b", "c"), ["b", "c"])
        .selectExpr(f"inline(array({derivation_exprs}))")
        .withColumn("head", F.explode("heads"))
        .where(_position_side("head") == SUBJ)
        .withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .select("head", *_BODY_POSITIONS, SUBJ, OBJ)
    )


def _count_distinct_pairs(edges: DataFrame, degrees: Table, bodies: Table) -> DataFrame:
    """Return ``low, high, n_predictions`` for unpruned bodies, given all ``degrees`` above 1.

    A pair can have duplicate derivations only if both its endpoints are *forks*, meaning they have
    multiple facts in their atom. Only those derivations are enumerated and deduplicated. All others
    yield unique predictions and can be counted from degrees alone.
    """
    degree_lookup = degrees.where("degree > 1").select(
        F.struct("entity", "position"), "degree"
    )
    reverse_key = F.expr("struct(other AS entity, position ^ 1 AS position)")
    fork_edges = store(
        lookup_values(edges, degree_lookup, fork=reverse_key)
        .where("fork IS NOT NULL")
        .drop("fork")
    )

    position_stats = materialize(
        edges.withColumn("is_fork", F.lit(False))
        .unionByName(fork_edges.df.withColumn("is_fork", F.lit(True)))
        .groupBy("entity", "position")
        .agg(
            F.expr("count_if(NOT is_fork) AS degree"),
            F.count_if("is_fork").alias("forks"),
        )
    )
    non_fork_counts = _join_body_positions(position_stats, bodies).selectExpr(
        "low", "high", "degree1 * degree2 - forks1 * forks2 AS n_pairs"
    )

    # Expand a fork edge only for bodies whose other position also has a fork edge at that entity.
    fork_bodies = store(
        _join_body_positions(position_stats.where("forks > 0"), bodies).drop(
            "degree1", "degree2"
        )
    )
    low_edges = balanced_join(
        fork_edges.df.selectExpr("entity", "position AS low", "other AS low_end"),
        fork_bodies.select("entity", "low", "high"),
        ["entity", "low"],
    )
    high_edges = fork_edges.select(
        "entity", F.col("position").alias("high"), F.col("other").alias("high_end")
    )
    key_sizes = fork_bodies.df.groupBy("entity", "high").agg(
        F.sum("forks1").alias("n_left"), F.max("forks2").alias("n_right")
    )
    paths = pairing_join(low_edges, high_edges, ["entity", "high"], sizes=key_sizes)
    fork_counts = paths.drop("entity").distinct().select("low", "high", F.lit(1))
    counts = non_fork_counts.union(fork_counts)
    return counts.groupBy("low", "high").agg(F.sum("n_pairs").alias("n_predictions"))


def _join_body_positions(position_stats: DataFrame, bodies: Table) -> DataFrame:
    """Return each entity's position pairs in ``bodies``, with ``degree`` and ``forks`` for both."""
    position_pairs = position_stats.toDF("entity", "low", "degree1", "forks1").join(
        position_stats.toDF("entity", "high", "degree2", "forks2").hint("merge"),
        "entity",
    )
    return balanced_join(
        position_pairs.where("low <= high"), bodies, ["low", "high"], "left_semi"
    )
