"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

The benchmark's pattern tables are built in small parts, and each part is broadcast once. The corpus
is scanned without a shuffle, and each text is tokenized once for all parts in a scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.expressions import wide_hash
from hornwork.llm.kernels import (
    run_start_mask,
    expand_run_lengths,
    to_utf8_bytes,
    with_text_columns,
)
from hornwork.llm.offsets import with_offsets
from hornwork.llm.words import (
    ALPHANUMERIC,
    SPACE,
    TokenizedTexts,
    merge_spans,
    split_words,
)
from hornwork.llm.wu_manber import PatternSet, WordSequence
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import materialize, measure_table, estimate_row_bytes, store

# Benchmark bytes collected to the driver at a time. A part can exceed this by at most one item.
_PART_BYTES = 4 * 1024**2
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCH_COLUMNS = ["spans", "item_ids"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    table_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` based on ``text``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Each ``(item_id, text)`` row of ``benchmark`` is split into sliding windows of ``window_words``
    words; a shorter item is a single window. ``spans`` holds the merged half-open word intervals
    of a document that match any window, and ``item_ids`` the sorted ids of the matching items.

    The pattern tables are about four times the size of the benchmark, and each Python worker holds
    up to ``table_bytes`` of them, by measured size. Exceeding that limit triggers extra scans,
    which materialize only their matches and do not change the result.

    Null texts have no words, and long texts are not truncated. Rows are evaluated independently,
    so document ids and duplicate rows have no effect. Items that share an id are listed once; an
    item with a null id still matches but is not listed. An empty benchmark matches nothing. Other
    columns are preserved unless they share a name with an output column. Empty input produces
    empty output.
    """
    ids = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    parts, n_bytes, previous_matches = [], 0, []
    for items in _parts(benchmark, min(_PART_BYTES, table_bytes // 8 + 1)):
        tables, size = _build_pattern_tables(items, window_words)
        if parts and n_bytes + size > table_bytes:
            scanned_df = _scan(
                _with_previous_matches(docs.select("text"), [], ids), parts, ids
            ).where("n_hit > 0")
            keyed_df = scanned_df.select(
                wide_hash(F.col("text")).alias("key"), *_MATCH_COLUMNS
            )
            previous_matches.append(materialize(keyed_df.distinct()))
            for part in parts:
                part.destroy()
            parts, n_bytes = [], 0
        parts.append(docs.sparkSession.sparkContext.broadcast(tables))
        n_bytes += size
    scanned_df = _scan(_with_previous_matches(docs, previous_matches, ids), parts, ids)
    return scanned_df.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input schema."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    flagged_df = find_contamination(packed_df, benchmark, window_words)
    return flagged_df.where("NOT contaminated").select("row.*")


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in parts, sorted by item size so few parts need every window length."""
    items = benchmark.select("item_id", to_utf8_bytes().alias("text"))
    n_parts = measure_table(items).n_bytes // part_bytes + 1
    if n_parts == 1:
        yield items.toArrow()
        return
    sized_df = items.withColumns(
        {"size": estimate_row_bytes(items), "content": F.xxhash64("item_id", "text")}
    )
    items_with_offsets = store(
        with_offsets(sized_df, ["size", "content"], F.col("size"), "offset")
    )
    for part_index in range(n_parts):
        yield items_with_offsets.df.where(
            f"`offset` div {part_bytes} = {part_index}"
        ).toArrow()
    items_with_offsets.release()


def _build_pattern_tables(items: pa.Table, window_words: int) -> tuple[tuple, int]:
    """Return ``(item ids, item word offsets, pattern set fields)`` and their total size in bytes.

    Each window length gets its own tables so that one short item does not limit the shift distance
    for all patterns. The tables are plain values, so executors can deserialize them without this
    library installed.
    """
    words = split_words(items["text"].to_pylist(), ALPHANUMERIC)
    sequence = _to_word_sequence(words)
    widths = np.minimum(words.counts, window_words)
    pattern_sets = []
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices, positions = expand_run_lengths(
            np.where(widths == width, words.counts - width + 1, 0)
        )
        pattern_sets.append(
            PatternSet.of(sequence, words.first[item_indices] + positions, width)
        )
    item_ids = items["item_id"].combine_chunks()
    n_bytes = item_ids.nbytes + words.first.nbytes + sequence.spellings.nbytes
    n_bytes += sum(patterns.table_bytes for patterns in pattern_sets)
    return (
        item_ids,
        words.first,
        [vars(patterns) for patterns in pattern_sets],
    ), n_bytes


def _with_previous_matches(
    docs: DataFrame, previous_matches: Sequence[DataFrame], ids: str
) -> DataFrame:
    """Add ``spans`` and ``item_ids`` from previous scans, with nulls for unmatched rows."""
    if not previous_matches:
        null = F.lit(None)
        return docs.withColumns(
            {"spans": null.cast(_SPANS_TYPE), "item_ids": null.cast(ids)}
        )
    by_text = reduce(lambda acc, df: acc.union(df), previous_matches).groupBy("key")
    merged = store(
        by_text.agg(*(F.flatten(F.collect_list(c)).alias(c) for c in _MATCH_COLUMNS))
    )
    keyed_df = (
        docs.drop(*_MATCH_COLUMNS)
        .select(wide_hash(F.col("text")), F.struct("*"))
        .toDF("key", "row")
    )
    return balanced_join(keyed_df, merged, "key", "left").select(
        "row.*", *_MATCH_COLUMNS
    )


def _scan(docs: DataFrame, parts: Sequence[Broadcast], ids: str) -> DataFrame:
    schema = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids {ids}"
    return with_text_columns(
        docs, partial(_search_texts, parts), schema, *map(F.col, _MATCH_COLUMNS)
    )


def _search_texts(
    parts: Sequence[Broadcast],
    texts: Sequence[bytes],
    spans: list[list],
    item_ids: list[list],
) -> tuple:
    """Match the texts against ``parts`` and merge with their existing spans and item ids."""
    words = split_words(texts, ALPHANUMERIC)
    sequence = _to_word_sequence(words)
    spans_by_row = defaultdict(list)
    ids_by_row = defaultdict(set)
    for row, previous_spans in enumerate(spans):
        if previous_spans:
            spans_by_row[row] = [
                (span["start"], span["end"]) for span in previous_spans
            ]
            ids_by_row[row].update(item_ids[row])
    for part in parts:
        for row, new_spans, new_ids in _iter_matches(words, sequence, *part.value):
            spans_by_row[row] += new_spans
            ids_by_row[row].update(new_ids)

    spans, item_ids = [[]] * len(texts), [[]] * len(texts)
    for row, row_spans in spans_by_row.items():
        spans[row], item_ids[row] = merge_spans(*np.array(row_spans).T), sorted(
            ids_by_row[row] - {None}
        )
    n_hit = [sum(end - start for start, end in row_spans) for row_spans in spans]
    return words.counts, n_hit, spans, item_ids


def _iter_matches(
    words: TokenizedTexts,
    sequence: WordSequence,
    item_ids: pa.Array,
    item_offsets: np.ndarray,
    pattern_sets: list,
) -> Iterator[tuple[int, list, list]]:
    """Yield ``(row, spans, item_ids)`` for each window length and matching text in one part."""
    for fields in pattern_sets:
        patterns = PatternSet(**fields)
        starts, pattern_ids = patterns.find(sequence)
        rows = np.searchsorted(words.first, starts, "right") - 1
        in_one_text = starts + patterns.length <= words.first[rows + 1]
        rows = rows[in_one_text]
        starts = starts[in_one_text]
        pattern_ids = pattern_ids[in_one_text]
        for begin, end in pairwise([*np.flatnonzero(run_start_mask(rows)), len(rows)]):
            positions = starts[begin:end] - words.first[rows[begin]]
            pattern_starts = patterns.all_starts(np.unique(pattern_ids[begin:end]))
            item_indices = np.unique(
                np.searchsorted(item_offsets, pattern_starts, "right") - 1
            )
            spans = merge_spans(positions, positions + patterns.length)
            yield rows[begin], spans, item_ids.take(item_indices).to_pylist()


def _to_word_sequence(words: TokenizedTexts) -> WordSequence:
    offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(words.data[words.data != SPACE]),
    ]
    return WordSequence(
        words.hashes(), pa.Array.from_buffers(pa.binary(), len(words.starts), buffers)
    )
