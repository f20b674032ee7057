"""Approximate graph profiling using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.operators.facts import drop_incomplete_triples, to_edges
from hornwork.operators.profiling import POSITION_KEY, degrees
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.scratch import Table, store

# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(triples: DataFrame, error: float = 0.001) -> DataFrame:
    """Return ``pred, side, entity, est_rows`` for the hottest join keys, in one pass over raw rows.

    Given N complete rows, including duplicates, every key with at least ``2 * error * N`` rows is
    returned, none with fewer than ``error * N`` is, and estimates are within ``error * N / 2``.
    """
    # A frequent-items sketch that tracks k of the 2N keys has an error below 3.5 * 2N / k.
    max_items_tracked = F.lit(math.ceil(14 / error))
    max_items_reported = F.lit(math.ceil(2 / error))
    encoded_key = F.concat_ws(
        " ", "side", F.length("pred").cast("string"), F.concat("pred", "entity")
    )
    partial_sketches = (
        to_edges(drop_incomplete_triples(triples))
        .select(
            encoded_key.alias("key"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_keys"),
        )
    )
    # Group by a constant: a global aggregate would have to merge zero sketches on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        (F.sum("n_keys") / 2).alias("n_rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_reported
    )
    heavy_hitters = merged_sketch.select("n_rows", F.inline(top_items))
    heavy_hitters = heavy_hitters.where(F.col("count") >= 1.5 * error * F.col("n_rows"))

    side, pred_length, pred_and_entity = (
        F.split("item", " ", 3)[index] for index in range(3)
    )
    return heavy_hitters.select(
        F.left(pred_and_entity, pred_length.cast("int")).alias("pred"),
        side.alias("side"),
        F.substr(pred_and_entity, pred_length.cast("int") + 1).alias("entity"),
        F.col("count").alias("est_rows"),
    )


def degree_percentiles(facts: DataFrame) -> DataFrame:
    """Return ``est_entities`` and degree ``p50, p90, p99`` per position, within 0.01% rank error."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("degree", list(percentiles.values()), 10_000)
    return (
        degrees(facts)
        .groupBy(*POSITION_KEY)
        .agg(
            F.count("*").alias("est_entities"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def estimate_argument_overlap(
    triples: DataFrame, min_jaccard: float = 0.2, sketch_size: int = 1024
) -> DataFrame:
    """Return ``pred_a, side_a, pred_b, side_b, est_jaccard`` for positions with similar entity sets.

    Each position samples about ``sketch_size`` entities: those whose hash is below its cutoff. Below
    the lower of two cutoffs, both sketches are a consistent uniform sample of their positions. Small
    positions are kept in full and compared exactly. Only the sketches are shuffled.
    """
    sketches = _build_position_sketches(triples, sketch_size)

    # Positions that meet the threshold share one of their lowest hashes with probability 1 - 1e-6.
    n_probes = math.ceil(math.log(1e-6) / math.log(1 - min(min_jaccard, 0.5)))
    probes = sketches.df.select(
        "position", F.explode(F.slice("sketch.units", 1, n_probes))
    )
    candidate_pairs = (
        probes.toDF("a", "unit")
        .join(probes.toDF("b", "unit"), "unit")
        .where(F.col("a") < F.col("b"))
        .select("a", "b")
        # The pairs are small but expensive to compare, so avoid coalescing them into one partition.
        .repartition(triples.sparkSession.sparkContext.defaultParallelism, "a", "b")
        .distinct()
    )

    def count_below_both_cutoffs(hashes: Column) -> Column:
        cutoff = F.least("of_a.cutoff", "of_b.cutoff")
        return F.size(F.filter(hashes, lambda value: value <= cutoff))

    jaccard = F.size(
        F.array_intersect("of_a.units", "of_b.units")
    ) / count_below_both_cutoffs(F.array_union("of_a.units", "of_b.units"))
    return (
        lookup_values(candidate_pairs, sketches, of_a="a", of_b="b")
        .select(
            *[
                F.col(f"{alias}.{field}").alias(f"{field}_{alias}")
                for alias in "ab"
                for field in POSITION_KEY
            ],
            jaccard.alias("est_jaccard"),
        )
        .where(F.col("est_jaccard") >= min_jaccard)
    )


def _build_position_sketches(triples: DataFrame, sketch_size: int) -> Table:
    """Return ``position, sketch``, where a sketch is a cutoff and the sorted entity hashes below it."""
    # Normalize the entity hash to a uniform value in [0, 1].
    normalized_hash = (F.shiftrightunsigned(F.xxhash64("entity"), 1) / 2.0**63).alias(
        "unit"
    )
    entity_hashes = to_edges(drop_incomplete_triples(triples)).select(
        *POSITION_KEY, normalized_hash
    )
    n_entities = F.greatest(F.approx_count_distinct("unit", rsd=0.1), F.lit(1))
    cutoffs = store(
        entity_hashes.groupBy(*POSITION_KEY).agg(
            (sketch_size / n_entities).alias("cutoff")
        )
    )
    return store(
        balanced_join(entity_hashes, cutoffs, POSITION_KEY)
        .where(F.col("unit") <= F.col("cutoff"))
        .groupBy(*POSITION_KEY, "cutoff")
        .agg(F.sort_array(F.collect_set("unit")).alias("units"))
        .select(
            F.struct(*POSITION_KEY).alias("position"),
            F.struct("cutoff", "units").alias("sketch"),
        )
    )
