"""Substring deduplication: remove passages seen earlier in the corpus, using Rabin-Karp hashes.

Every sliding window of words is hashed and shuffled to a fixed-size bucket, where duplicate hashes
are detected. All but the earliest occurrence of each hash are shuffled again, this time by
document, and merged into intervals.

Each task deduplicates its buffered windows before the shuffle, so even a passage that makes up a
third of the corpus reaches its bucket only once per buffer. Windows are shuffled as arrays, one row
per buffer and *lane* (the shuffle key). With few buckets, each lane is a single bucket. When that
would leave only a few windows per row, a lane groups many buckets, which the receiving task
separates by sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.findings import with_findings
from hornwork.llm.kernels import (
    to_list_array,
    map_batches,
    run_start_mask,
    expand_run_lengths,
    slice_text_batch,
    to_utf8_bytes,
    with_text_columns,
)
from hornwork.llm.words import VERBATIM, rabin_karp, scramble, split_words
from hornwork.plans.scratch import store

# A second hash selects the bucket. A false match requires both hashes to collide, so its
# probability per window depends on the bucket size rather than the corpus size.
_BUCKET_BASE = 0xD1342543DE82EF95
_LOAD_WINDOWS = 500_000
_PREFERRED_LANES = 2048
# With fewer buckets per lane than this, the extra sort costs more than the grouping saves.
_MIN_BUCKETS_PER_LANE = 4
_MAX_BUCKETS_PER_LANE = 128
_LEAST_TASK_BYTES = 1024**2
_MAX_ID = 2**63 - 1
# A column that is all zeros in a buffer is encoded as null to reduce shuffle size. This applies to
# `hash` for known repeats, `variant` for unique ids, `start_high` for all but very long texts, and
# `part` for single-bucket lanes.
_PACKED_WINDOWS_SCHEMA = (
    "lane long, are_repeats boolean, part array<byte>, hash array<long>, doc array<long>, "
    "variant array<long>, start_high array<short>, start_low array<short>"
)
_INTERVALS_SCHEMA = (
    "doc long, variant long, removed array<struct<start: int, end: int>>"
)


class _BucketPartitioning(NamedTuple):
    """Bucket-to-lane mapping: bucket ``b`` is part ``b // n_lanes`` of lane ``b % n_lanes``."""

    n_buckets: int
    n_lanes: int
    n_tasks: int

    @classmethod
    def of(cls, n_bytes: int, bucket_bytes: int) -> _BucketPartitioning:
        n_buckets = n_bytes // bucket_bytes + 1
        n_lanes = max(_PREFERRED_LANES, -(-n_buckets // _MAX_BUCKETS_PER_LANE))
        if n_buckets < _MIN_BUCKETS_PER_LANE * n_lanes:
            n_lanes = n_buckets
        return cls(n_buckets, n_lanes, min(n_lanes, n_bytes // _LEAST_TASK_BYTES + 1))


class _Windows(NamedTuple):
    """Windows as parallel arrays. ``(doc, variant, start)`` is a window's corpus position."""

    bucket: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def take(self, indices: np.ndarray) -> _Windows:
        return _Windows(*(column[indices] for column in self))

    def homeward(self, n_buckets: int) -> _Windows:
        """Rebucket known repeats by document and zero their hashes, which are no longer needed."""
        doc_buckets = scramble((self.doc ^ self.variant).view(np.uint64)) % n_buckets
        return self._replace(
            bucket=doc_buckets.view(np.int64), hash=np.zeros_like(self.hash)
        )

    def packed(self, n_lanes: int, are_repeats: bool) -> pa.RecordBatch:
        """Pack into one row per lane, preserving order so that runs of one document compress."""
        part, lane = np.divmod(self.bucket, n_lanes)
        order = np.argsort(lane.astype(np.min_scalar_type(n_lanes)), kind="stable")
        windows = self._replace(bucket=part.astype(np.int8)).take(order)
        lane = lane[order]
        lane_starts = np.flatnonzero(run_start_mask(lane))
        arrays = dict(zip(("part", "hash", "doc", "variant"), windows))
        arrays["start_high"] = (windows.start >> 16).astype(np.int16)
        list_columns = {
            name: _to_lists_or_nulls(values, lane_starts)
            for name, values in arrays.items()
        }
        list_columns["start_low"] = to_list_array(
            windows.start.astype(np.int16), lane_starts
        )
        key_columns = {
            "lane": lane[lane_starts],
            "are_repeats": np.full(len(lane_starts), are_repeats),
        }
        return pa.record_batch(key_columns | list_columns)

    @classmethod
    def unpacked(cls, rows: pa.Table) -> _Windows:
        """Unpack rows into windows whose ``bucket`` field holds the part index within the lane."""
        lengths = pc.list_value_length(rows["start_low"]).to_numpy()
        *keys, high, low = (
            _flatten_lists(column, lengths) for column in rows.columns[2:]
        )
        start = high.astype(np.int32) << 16 | low.view(np.uint16)
        return cls(*keys, start)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_bytes: int = 4 * 1024**2
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` to rows of ``(doc_id, text)``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is covered by
    a window that also occurs earlier: in a smaller ``doc_id``, or earlier in the same text.
    ``removed`` lists the maximal half-open intervals of such words, and ``kept_text`` is the text
    without them and their trailing whitespace. Each bucket holds the windows of about
    ``bucket_bytes`` of text; this setting does not affect the result.

    A null text has no words and stays null; long texts are not truncated. Null ids sort last.
    Different texts with the same id are ordered by their hashes, and exact duplicate rows all get
    the same result. Other columns are preserved unless their names collide with the output columns.
    Empty input gives empty output.
    """
    stats = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"),
        (F.count_distinct("doc_id") == F.count("*")).alias("ids_are_unique"),
    ).first()
    doc_keys = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        (F.lit(0) if stats.ids_are_unique else F.xxhash64("text"))
        .cast("long")
        .alias("variant"),
    ]
    routes = _BucketPartitioning.of(stats.n_bytes, bucket_bytes)
    # A window's partition depends on its buffer, so a retried task must read the same row order.
    texts = docs.select(to_utf8_bytes().alias("text"), *doc_keys).sortWithinPartitions(
        "doc", "variant"
    )
    windows = map_batches(
        texts, partial(_pack_windows, window_words, routes), _PACKED_WINDOWS_SCHEMA
    )
    repeats = _apply_per_bucket(
        windows, routes, partial(_find_repeats, routes), _PACKED_WINDOWS_SCHEMA
    )
    merge_fn = partial(_merge_repeats, window_words)
    intervals = store(_apply_per_bucket(repeats, routes, merge_fn, _INTERVALS_SCHEMA))

    output_columns = ["n_words", "n_removed", "removed", "kept_text"]
    rows = docs.drop(*output_columns).select(*doc_keys, F.struct("*").alias("row"))
    annotated_df = with_findings(rows, intervals, "doc", "variant").select(
        "row.*", F.coalesce("removed", F.array()).alias("removed")
    )
    schema = "n_words long, n_removed long, kept_text binary"
    deduplicated_df = with_text_columns(
        annotated_df, _remove_intervals, schema, F.col("removed")
    )
    decoded_text = F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string"))
    return deduplicated_df.withColumn("kept_text", decoded_text)


def _to_lists_or_nulls(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    lists = to_list_array(values, starts)
    return lists if values.any() else pa.nulls(len(lists), lists.type)


def _flatten_lists(lists: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """Flatten lists of the given lengths, expanding null lists to zeros."""
    non_null_values = pc.list_flatten(lists).to_numpy()
    if not lists.null_count:
        return non_null_values
    values = np.zeros(lengths.sum(), non_null_values.dtype)
    values[np.repeat(lists.is_valid().to_numpy(), lengths)] = non_null_values
    return values


def _apply_per_bucket(
    packed_df: DataFrame,
    routes: _BucketPartitioning,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle the rows by lane, and apply the kernel to the rows of each bucket."""

    def apply_kernel(rows: pa.Table) -> pa.Table:
        return kernel(rows)

    def apply_to_sorted_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for _, rows in groupby(
            _iter_single_rows(batches), key=lambda row: row["lane"][0]
        ):
            yield from (
                batch.columns
                for batch in kernel(pa.Table.from_batches(rows)).to_batches()
            )

    if routes.n_lanes == routes.n_buckets:
        return packed_df.groupBy("lane").applyInArrow(apply_kernel, schema)
    lanes = packed_df.repartitionById(
        routes.n_tasks, (F.col("lane") % routes.n_lanes).cast("int")
    )
    buckets = map_batches(
        lanes, partial(_repack_by_bucket, routes), _PACKED_WINDOWS_SCHEMA
    )
    return map_batches(
        buckets.sortWithinPartitions("lane"), apply_to_sorted_buckets, schema
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _repack_by_bucket(
    routes: _BucketPartitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    """Repack the windows with one lane per bucket."""
    for batch in batches:
        for are_repeats in batch["are_repeats"].unique().to_pylist():
            rows = pa.table(batch.filter(pc.equal(batch["are_repeats"], are_repeats)))
            windows = _Windows.unpacked(rows)
            lanes = rows["lane"].to_numpy()[pc.list_parent_indices(rows["start_low"])]
            buckets = lanes + windows.bucket.astype(np.int64) * routes.n_lanes
            yield windows._replace(bucket=buckets).packed(
                routes.n_buckets, are_repeats
            ).columns


def _pack_windows(
    width: int, routes: _BucketPartitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    buffer, n_windows = [], 0
    for chunk in (chunk for batch in batches for chunk in slice_text_batch(batch)):
        buffer.append(_hash_windows(chunk, width, routes.n_buckets))
        n_windows += len(buffer[-1].hash)
        if n_windows >= _LOAD_WINDOWS:
            yield from _pack_window_buffer(buffer, routes)
            buffer, n_windows = [], 0
    if n_windows:
        yield from _pack_window_buffer(buffer, routes)


def _hash_windows(batch: pa.RecordBatch, width: int, n_buckets: int) -> _Windows:
    words = split_words(batch["text"].to_pylist(), VERBATIM)
    text_indices, start = expand_run_lengths(np.maximum(words.counts - width + 1, 0))
    word_hashes = words.hashes()
    offsets = words.first[text_indices] + start
    bucket = (
        rabin_karp(word_hashes, offsets, offsets + width, _BUCKET_BASE) >> 32
    ) * n_buckets >> 32
    return _Windows(
        bucket.view(np.int64),
        rabin_karp(word_hashes, offsets, offsets + width).view(np.int64),
        batch["doc"].to_numpy()[text_indices],
        batch["variant"].to_numpy()[text_indices],
        start.astype(np.int32),
    )


def _pack_window_buffer(
    buffer: Sequence[_Windows], routes: _BucketPartitioning
) -> Iterator[list[pa.Array]]:
    """Yield packed rows for the first occurrences in the buffer, then for its repeats."""
    earliest, repeats = _split_repeats(_Windows(*map(np.concatenate, zip(*buffer))))
    yield earliest.packed(routes.n_lanes, are_repeats=False).columns
    yield repeats.homeward(routes.n_buckets).packed(
        routes.n_lanes, are_repeats=True
    ).columns


def _split_repeats(windows: _Windows) -> tuple[_Windows, _Windows]:
    """Split windows into the earliest occurrence of each hash and repeats at later positions."""
    hash_order = np.argsort(windows.hash)
    is_run_start = run_start_mask(windows.hash[hash_order])
    duplicate_indices = hash_order[~(is_run_start & np.roll(is_run_start, -1))]
    duplicate_indices = duplicate_indices[
        np.lexsort(windows.take(duplicate_indices)[::-1])
    ]
    sorted_duplicates = windows.take(duplicate_indices)
    is_later = ~run_start_mask(sorted_duplicates.bucket, sorted_duplicates.hash)
    is_earliest = np.ones(len(hash_order), bool)
    is_earliest[duplicate_indices[is_later]] = False
    repeat_indices = np.sort(
        duplicate_indices[is_later & run_start_mask(*sorted_duplicates)]
    )
    return windows.take(is_earliest), windows.take(repeat_indices)


def _find_repeats(routes: _BucketPartitioning, rows: pa.Table) -> pa.Table:
    """Return the rows already flagged as repeats, plus the repeats found in the remaining rows."""
    _, repeats = _split_repeats(
        _Windows.unpacked(rows.filter(pc.invert(rows["are_repeats"])))
    )
    new_repeats = pa.table(
        repeats.homeward(routes.n_buckets).packed(routes.n_lanes, are_repeats=True)
    )
    return pa.concat_tables(
        [rows.filter(rows["are_repeats"]), new_repeats.cast(rows.schema)]
    )


def _merge_repeats(width: int, rows: pa.Table) -> pa.Table:
    """Merge each document's adjacent or overlapping repeated windows into maximal intervals."""
    repeats = _Windows.unpacked(rows)
    order = np.lexsort((repeats.start, repeats.variant, repeats.doc))
    *_, doc, variant, start = repeats.take(order)
    is_interval_start = run_start_mask(doc, variant) | (
        start > np.roll(start, 1) + width
    )
    bounds = [start[is_interval_start], start[np.roll(is_interval_start, -1)] + width]
    doc = doc[is_interval_start]
    variant = variant[is_interval_start]
    doc_starts = np.flatnonzero(run_start_mask(doc, variant))
    removed = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), doc_starts
    )
    return pa.table(
        {"doc": doc[doc_starts], "variant": variant[doc_starts], "removed": removed}
    )


def _remove_intervals(texts: Sequence[bytes], removed: Sequence[list[dict]]) -> tuple:
    words = split_words(texts, VERBATIM)
    kept_texts = list(texts)
    for row, (text, spans) in enumerate(zip(texts, removed)):
        if spans:
            word_starts = (
                words.starts[words.first[row] : words.first[row + 1]]
                - words.origins[row]
            )
            byte_offsets = np.append(word_starts, len(text))
            kept_starts = [0, *(byte_offsets[span["end"]] for span in spans)]
            kept_ends = [*(byte_offsets[span["start"]] for span in spans), len(text)]
            kept_texts[row] = b"".join(
                text[start:end] for start, end in zip(kept_starts, kept_ends)
            )
    n_removed = [
        sum(span["end"] - span["start"] for span in spans) for spans in removed
    ]
    return words.counts, n_removed, kept_texts
