"""Operations on facts: distinct, non-null ``(pred, subj, obj)`` triples of names or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ, entity_columns_by_side
from hornwork.plans.scratch import HIGH_COMPRESSION_CODEC, materialize
from hornwork.plans.sieves import deduplicate_by_hash
from hornwork.plans.tasks import bounded_tasks

TRIPLE_COLUMNS = ["pred", "subj", "obj"]


def drop_incomplete_triples(df: DataFrame) -> DataFrame:
    """Select the triple columns and drop rows where any of them is null. Duplicates are kept."""
    is_complete = (
        F.col("pred").isNotNull() & F.col("subj").isNotNull() & F.col("obj").isNotNull()
    )
    return df.where(is_complete).select(*TRIPLE_COLUMNS)


def dedup_facts(df: DataFrame, stored: bool = False) -> DataFrame:
    """Drop incomplete and duplicate triples to produce the facts that other operators expect.

    If ``stored`` is true, the input is scanned three times so only likely duplicates are shuffled.
    """
    triples = drop_incomplete_triples(df)
    return deduplicate_by_hash(triples) if stored else triples.distinct()


def store_sorted(facts: DataFrame, n_rows: int = 0) -> DataFrame:
    """Materialize the facts, sorted within each file.

    Adjacent rows then share their predicate and often their subject, which improves compression both
    on disk and in every shuffle that reads these files. If computing ``facts`` involves a shuffle,
    pass ``n_rows``, an upper bound on the row count that determines the number of tasks.
    """
    with bounded_tasks(facts.sparkSession, n_rows):
        return materialize(
            facts.sortWithinPartitions(*TRIPLE_COLUMNS), codec=HIGH_COMPRESSION_CODEC
        )


def to_edges(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per endpoint: ``pred, side, entity, other`` plus extra columns."""
    return (
        facts.withColumn("side", F.explode(F.array(F.lit(SUBJ), F.lit(OBJ))))
        .withColumns(entity_columns_by_side("entity", "other"))
        .drop(SUBJ, OBJ)
    )


def entities(facts: DataFrame) -> DataFrame:
    """Return the distinct subjects and objects in a single ``entity`` column."""
    return facts.select(F.explode(F.array(SUBJ, OBJ)).alias("entity")).distinct()


def diff_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from ``old`` to ``new`` as triples with an ``op`` of ``add`` or ``remove``.

    Both inputs may contain duplicates and nulls; they are cleaned and compared in a single shuffle.
    """
    combined = (
        drop_incomplete_triples(old)
        .withColumn("is_new", F.lit(False))
        .union(drop_incomplete_triples(new).withColumn("is_new", F.lit(True)))
    )
    return (
        combined.groupBy(*TRIPLE_COLUMNS)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .where(F.col("in_new") != F.col("in_old"))
        .select(
            *TRIPLE_COLUMNS,
            F.when(F.col("in_new"), "add").otherwise("remove").alias("op"),
        )
    )
