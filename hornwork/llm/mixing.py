"""Mix sources to target weights with a golden-ratio schedule.

Each source's documents are shuffled, concatenated, repeated once per epoch, and split into blocks
with a fixed word count. The unit interval is divided among the sources by weight, and slot ``i``
of the mix goes to the source whose subinterval contains the fractional part of ``i / phi``, where
``phi`` is the golden ratio. A source's ``k``-th slot takes its ``k``-th block, and blocks without a
slot are dropped. The sequence has low discrepancy, so every contiguous range of the mix contains
the sources in close to their target proportions.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import gcd, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.llm.expressions import count_at_most, long_array
from hornwork.llm.offsets import with_offsets, with_tie_breaker
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import materialize, store

_INVERSE_GOLDEN_RATIO = (sqrt(5) - 1) / 2
_N_STEP_CANDIDATES = 64
_POSITION_COLUMNS = ["source_no", "offset", "size"]
MAX_SOURCES = 100_000
# A mapping from source to weight, or a function from the sorted sources (null last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix.

    ``layout`` has one row per document, with its word ``offset`` in its shuffled source.
    ``pieces`` lists the spans to read, ordered by ``slot`` and ``position``: ``n_words`` words of
    ``doc_id`` starting at ``first_word``, in the source's zero-based ``epoch``.
    """

    layout: DataFrame
    pieces: DataFrame

    def documents(self) -> DataFrame:
        """Return the layout with each document's ``slots`` and words ``taken`` over all epochs."""
        usage = self.pieces.groupBy(*_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_set("slot")).alias("slots"),
        )
        # Any number of empty documents can share a join key, so exclude them from the join.
        non_empty_docs = self.layout.where("size > 0").join(
            usage, _POSITION_COLUMNS, "left"
        )
        all_docs = non_empty_docs.unionByName(
            self.layout.where("size = 0"), allowMissingColumns=True
        )
        return all_docs.fillna(0, ["taken"]).withColumn(
            "slots", F.coalesce("slots", F.array())
        )

    def copies(self) -> DataFrame:
        """Return a row per epoch that uses at least half of a document, with its first ``slot``."""
        by_doc_epoch = self.pieces.groupBy(
            *_POSITION_COLUMNS, "doc_id", "fingerprint", "epoch"
        )
        usage = by_doc_epoch.agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("slot")
        )
        return usage.where("2 * taken >= size")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of the ``(doc_id, source, text)`` rows.

    The word budget is allocated to sources by :func:`compute_capped_targets`, and each target is
    met to the nearest word. A source starts a new epoch only after all its documents are used.

    Words are delimited by ASCII whitespace. A null or blank text has size 0 and is never selected;
    a long text spans multiple blocks. Null is a valid source, and a source without a weight is not
    sampled. Ids may be null or duplicated: every row is a separate document, and the result depends
    only on the rows and the seed. Other columns are ignored. Empty input returns an empty mix.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)
    ).cast("long")
    doc_stats = docs.select(
        "doc_id", "source", _row_fingerprint(seed), word_count.alias("size")
    )
    doc_sizes = with_tie_breaker(doc_stats, "tie")
    source_targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    targets_df = F.broadcast(docs.sparkSession.createDataFrame(source_targets))
    joined = doc_sizes.join(targets_df, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
    shuffle_order = ["fingerprint", "doc_id", "tie"]
    offsets_df = with_offsets(
        joined, shuffle_order, F.col("size"), "offset", ["source_no"]
    )
    layout = materialize(offsets_df.drop("tie"))

    slots = schedule_slots(
        docs.sparkSession, -(-source_targets["quota"].to_numpy() // block_words)
    )
    # A source's last block is truncated to the remainder of its quota.
    capacity = F.expr(
        f"if(block = quota div {block_words}, quota % {block_words}, {block_words})"
    )
    pieces = (
        _split_into_blocks(layout, block_words)
        .join(slots, ["source_no", "block"])
        .withColumn("n_words", F.least("n_words", capacity - F.col("position")))
    )
    return MixPlan(layout, pieces.where("n_words > 0").drop("quota"))


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, once per ``epoch`` that :func:`plan_mix` selects it.

    ``mix_slot`` is the slot where that copy starts, which defines the training order. Existing
    ``epoch`` and ``mix_slot`` columns are overwritten. Texts are never split, so the document at
    which a source reaches its target is rounded to the nearest number of copies. Rows with the same
    id, source and text are counted separately, but one representative row is used for all of them.
    """
    copies = plan_mix(docs, weights, share, max_epochs, block_words, seed).copies()
    join_key = F.struct("doc_id", "fingerprint").alias("key")
    copies = store(copies.select(join_key, F.col("slot").alias("mix_slot"), "epoch"))
    join_key = F.struct("doc_id", _row_fingerprint(seed)).alias("key")
    packed_df = docs.drop("mix_slot", "epoch").select(
        join_key, F.struct("*").alias("row")
    )
    [has_duplicate_ids] = docs.agg(F.count_distinct("doc_id") < F.count("*")).first()
    if has_duplicate_ids:
        representative = F.min_by("row", F.xxhash64(F.to_json("row")))
        packed_df = materialize(
            packed_df.groupBy("key").agg(representative.alias("row"))
        )
    return balanced_join(packed_df, copies, "key").select("row.*", "mix_slot", "epoch")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``share * sum(sizes)`` by weight, capping each source at ``max_epochs * size``.

    The excess from capped sources is redistributed among the others in the same way.
    """
    weights = [Fraction(weight) for weight in weights]
    if len(weights) != len(sizes) or min(weights, default=0) < 0:
        raise ValueError("Every source needs one weight, which must not be negative.")
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    weighted_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        fair_share = remaining_words * weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs) * sizes[source])
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def schedule_slots(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Return the ``(slot, source_no, block)`` schedule, given the block count of each source.

    :func:`golden_point` selects each slot's source, and ``block`` is the slot's zero-based rank
    within that source.
    """
    upper_bounds = np.cumsum(n_blocks)
    n_slots = int(n_blocks.sum())
    source_no = count_at_most(
        golden_point("slot", n_slots), long_array(upper_bounds), len(upper_bounds)
    )
    assignments = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("source_no", source_no.cast("long"))
    )
    return with_offsets(assignments, ["slot"], F.lit(1), "block", ["source_no"])


def golden_point(slot_col: str, n_slots: int) -> Column:
    """Approximate the fractional part of ``slot_col / phi``, in units of ``1 / n_slots``."""
    product = (
        f"CAST(`{slot_col}` AS decimal(18, 0)) * {find_golden_ratio_step(n_slots)}"
    )
    return F.expr(f"CAST({product} % {max(n_slots, 1)} AS long)")


def find_golden_ratio_step(n_slots: int) -> int:
    """Find a step coprime to ``n_slots`` such that ``step / n_slots`` approximates ``1 / phi``.

    Its multiples hit every residue modulo ``n_slots`` exactly once, so even a single-block source
    gets its slot. Among the nearby candidates, the one with the smallest sum of continued fraction
    terms is chosen, since that sum bounds the discrepancy of every contiguous range.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal_step - _N_STEP_CANDIDATES, 1),
        min(ideal_step + _N_STEP_CANDIDATES, n_slots),
    )
    coprime_steps = [step for step in candidates if gcd(step, n_slots) == 1]
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
        default=1,
    )


def _row_fingerprint(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("fingerprint")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> pa.Table:
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources. Group them into fewer."
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, source_weights, share, max_epochs)
    quotas = [
        min(round(target), int(max_epochs * size))
        for target, size in zip(targets, sizes)
    ]
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": np.array(targets, float),
            "quota": pa.array(quotas, pa.int64()),
        }
    )


def _split_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, for every full or partial epoch of a source's quota."""
    block_start = f"block * {block_words}"
    return (
        layout.where("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("start", F.expr("epoch * source_size + `offset`"))
        .withColumn("stop", F.expr("start + size"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
        .withColumn("cut", F.expr(f"greatest(start, {block_start})"))
        .selectExpr(
            "source_no",
            "block",
            f"cut - {block_start} AS position",
            "doc_id",
            "cut - start AS first_word",
            f"least(stop, {block_start} + {block_words}) - cut AS n_words",
            "epoch",
            "source",
            "fingerprint",
            "`offset`",
            "size",
            "quota",
        )
    )
