"""Tests for tokenization, rolling hashes, running totals and connected components."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hornwork.llm.components import find_min_reachable_nodes
from hornwork.llm.kernels import slice_text_batch
from hornwork.llm.offsets import with_offsets
from hornwork.llm.words import VERBATIM, merge_spans, rabin_karp, split_words
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import table

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("ab\0é \n\u00a0", max_size=40), min_size=1, max_size=5))
def test_split_words_matches_regex_and_hashes_do_not_collide(texts):
    words = split_words([text.encode() for text in texts], VERBATIM)
    tokens = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.first)] == list(
        map(brute_force.words, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_rolling_hash_matches_polynomial_definition():
    symbols = np.random.default_rng(0).integers(2**64, size=30, dtype=np.uint64)
    starts = np.arange(24)
    expected = [
        sum(
            int(symbol) * 31 ** (6 - i)
            for i, symbol in enumerate(symbols[start : start + 7])
        )
        for start in starts
    ]
    assert rabin_karp(symbols, starts, starts + 7, 31).tolist() == [
        e % 2**64 for e in expected
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_are_maximal_and_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    expected = {
        position for start, length in spans for position in range(start, start + length)
    }
    assert (
        brute_force.covered_positions(merge_spans(starts, starts + lengths)) == expected
    )


def test_batch_slices_are_size_bounded_and_preserve_all_rows():
    texts = [b"x" * size for size in (10, 5000, 0, 900, 900, 900, 3)]
    batches = [
        batch[0].to_pylist()
        for batch in slice_text_batch(pa.record_batch({"text": texts}), 1024)
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[:-1])) < 1024 for batch in batches)


def test_offsets_accumulate_across_partitions_within_a_group(spark):
    values = [(0 if n < 150 else n % 4, n, n % 7) for n in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        input_df = table(spark, values, "kind int, n int, size int")
        result_rows = rows(
            with_offsets(input_df, ["n"], F.col("size"), "before", ["kind"])
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row[:3] for row in result_rows] == sorted(values)
    for kind in range(4):
        _, _, sizes, offsets = zip(*(row for row in result_rows if row[0] == kind))
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))


def test_connected_components_of_chains_stars_and_cycles(spark, as_at_scale):
    rng = random.Random(1)
    cycle_nodes = rng.sample(range(100, 140), 40)
    edges = [
        *pairwise(range(40)),
        *pairwise(cycle_nodes),
        (cycle_nodes[0], cycle_nodes[-1]),
    ]
    edges += [(299, n) for n in range(200, 260)] + [(-5, -6), (-6, -5), (500, 500)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    result = find_min_reachable_nodes(table(spark, edges, "a long, b long"))
    assert rows(result.df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
