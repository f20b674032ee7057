"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages process the full text, pass extra columns through, and return no rows for empty input.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from hornwork.llm import queries
from hornwork.llm.decontamination import drop_contaminated
from hornwork.llm.language import (
    UNDETERMINED,
    filter_by_language,
    train_language_filters,
)
from hornwork.llm.mixing import resample_documents
from hornwork.llm.near_duplicates import drop_near_duplicates
from hornwork.llm.sharding import assign_hilbert_shards
from hornwork.plans.scratch import materialize
from hornwork.session import limit_arrow_batches


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in any of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. Rows are classified by text only, so null
    labels, null ids and duplicate rows do not affect the result. If no text is labelled, there is
    no training data, so the stage warns and keeps every row.
    """
    limit_arrow_batches(spark)
    filters = train_language_filters(docs)
    if set(filters.languages) - {UNDETERMINED}:
        return filter_by_language(docs, filters)
    if not docs.isEmpty():
        warnings.warn(
            "No text has a language label, so none is judged or dropped.", stacklevel=2
        )
    return docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Rows with no words or a null id never match another row. Only one row is kept per id.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark.

    Null and empty texts are kept. Rows are matched by text only, regardless of id.
    """
    limit_arrow_batches(spark)
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target word count.

    Appends ``mix_slot`` (the position in the training order) and ``epoch`` to each sampled row.
    Texts with no words are never sampled. A null source is treated as a separate source, and every
    row counts, regardless of id.
    """
    weights = queries.source_weights
    return resample_documents(docs, weights, queries.MIX_SHARE, queries.MIX_MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents along a Hilbert curve and assign each a shard and a slot.

    If present, ``mix_slot`` is used as a curve dimension, so a contiguous range of the training
    order spans few files and a document's epochs are stored apart. Every row is assigned a slot,
    including duplicates, and nulls sort first in each dimension.
    """
    dimensions = queries.SHARD_DIMENSIONS + ["mix_slot"] * ("mix_slot" in docs.columns)
    return assign_hilbert_shards(docs, dimensions, queries.N_SHARDS, size="n_chars")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the result of each.

    Each result goes to a new directory ``<output>/<stage>``, or to a scratch table by default.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), output and f"{output}/{name}")
    return docs
