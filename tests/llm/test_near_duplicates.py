"""Tests for HyperMinHash near-duplicate detection on synthetic texts."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from hornwork.llm import hyperminhash, near_duplicates
from hornwork.llm.linking import SetLinker
from hornwork.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from hornwork.llm.words import scramble
from tests.comparison import sort_rows, rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)


def make_sketch_pairs(n_shared, n_own, n_pairs):
    """Sketch pairs of random sets, each with ``n_shared`` common and ``n_own`` unique elements."""
    shape = n_pairs, n_shared + 2 * n_own
    hashes = np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)
    sides = hashes[:, : n_shared + n_own], hashes[:, n_own:]
    return [hyperminhash.sketch(list(np.sort(side))) for side in sides]


def estimate_similarities(left, right, set_size):
    probs = hyperminhash.zero_count_probabilities(np.array([set_size]))
    pairs = zip(left, right)
    return np.array(
        [hyperminhash.estimate_jaccard(a, b[None], probs[0], probs) for a, b in pairs]
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int(("00000011" + "0001" + "1010000001").ljust(64, "1"), 2)
    [registers] = hyperminhash.sketch(
        [np.array([min_hash, min_hash + 2**54], np.uint64)]
    )
    assert divmod(int(registers[3]), 1024) == (3 + 1, 0b1010000001)
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("n_shared, n_own", [(16, 2), (160, 20), (4000, 500)])
def test_pairs_at_threshold_are_estimated_accurately_and_share_a_band(n_shared, n_own):
    left, right = make_sketch_pairs(n_shared, n_own, n_pairs=300)
    estimates = estimate_similarities(left, right, n_shared + n_own)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() > 0.7
    width = hyperminhash.choose_band_width(0.8, 1e-5)
    band_matches = hyperminhash.compute_band_keys(
        left, width
    ) == hyperminhash.compute_band_keys(right, width)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.8**width, rel=0.1)


def test_estimate_corrects_for_random_collisions():
    left, right = make_sketch_pairs(0, 2000, n_pairs=3000)
    assert (
        abs(estimate_similarities(left, right, 2000).mean())
        < 0.3 * (left == right).mean()
    )


def test_short_unrelated_texts_share_no_band():
    left, right = (
        hyperminhash.compute_band_keys(side, 7)
        for side in make_sketch_pairs(0, 8, n_pairs=300)
    )
    assert not (left == right).any()


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Count the pairs compared by the estimating matcher (in either step) and the exact matcher."""
    counts = {}
    for kind in ("estimating", "exact"):
        counts[kind] = count = spark.sparkContext.accumulator(0)
        matcher = getattr(near_duplicates, f"_{kind}_matcher")

        def counting_matcher(threshold, payloads, matcher=matcher, count=count):
            is_similar = matcher(threshold, payloads)
            return lambda node, candidates: count.add(len(candidates)) or is_similar(
                node, candidates
            )

        monkeypatch.setattr(near_duplicates, f"_{kind}_matcher", counting_matcher)
    return counts


def test_groups_larger_than_a_block_keep_all_links(spark, as_at_scale):
    rng, threshold = random.Random(0), Fraction(4, 5)
    clique = [{*range(40), 1000 + n} for n in range(80)]
    chain = [set(range(start, start + 36)) for start in range(100, 140, 4)]
    near_misses = [
        set(rng.sample(range(500, 530), rng.randint(20, 24))) for _ in range(60)
    ]
    sets = rng.sample(clique + chain + near_misses, 150)
    payloads = [
        np.sort(scramble(np.fromiter(elements, np.uint64))).tobytes()
        for elements in sets
    ]
    members = [(8, 999, payloads[0]), *((7, *member) for member in enumerate(payloads))]
    members_df = table(spark, members, "group long, node long, payload binary")
    linker = SetLinker(
        threshold, partial(near_duplicates._exact_matcher, threshold), block_rows=4
    )
    result = linker.components(
        members_df, known_links=table(spark, [], "node long, root long")
    )

    pairs = combinations(enumerate(sets), 2)
    links = [(a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)]
    roots = brute_force.components(range(150), links)
    assert rows(result.df) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.parametrize("n_own", [45, 90])
def test_pages_sharing_a_template_need_few_comparisons(spark, comparisons, n_own):
    rng = random.Random(1)
    template = random_words(rng, 300)
    texts = [" ".join(template + random_words(rng, n_own)) for _ in range(3000)]
    docs_df = table(spark, enumerate([*texts, f"{texts[5]} again"]), TEXTS_SCHEMA)
    duplicates_df = find_near_duplicate_components(docs_df, 0.85).where("NOT kept")
    assert rows(duplicates_df, "doc_id", "component_id") == [(3000, 5)]
    assert 0 < comparisons["exact"].value <= comparisons["estimating"].value < 3000


def test_large_clusters_sharing_a_template_need_few_comparisons_per_document(
    spark, comparisons
):
    rng = random.Random(2)
    template = random_words(rng, 300)
    pages = [" ".join(template + random_words(rng, 45)) for _ in range(3)]
    docs_df = table(
        spark, [(n, f"{pages[n % 3]} v{n}") for n in range(3000)], TEXTS_SCHEMA
    )
    actual = rows(
        find_near_duplicate_components(docs_df, 0.85, block_rows=16),
        "doc_id",
        "component_id",
    )
    assert actual == [(n, n % 3) for n in range(3000)]
    assert comparisons["exact"].value <= comparisons["estimating"].value < 16 * 3000


def test_long_edit_chain_matches_brute_force(spark):
    rng, texts = random.Random(4), []
    words = random_words(rng, 150)
    for step in range(300):
        for position in rng.sample(range(150), 2 if step % 100 else 4):
            words[position] = f"edit{step}at{position}"
        texts.append(" ".join(words))
    docs = list(zip(rng.sample(range(300), 300), texts))
    actual = rows(
        find_near_duplicate_components(
            table(spark, docs, TEXTS_SCHEMA), 0.85, block_rows=8
        )
    )
    assert actual == sort_rows(brute_force.near_duplicates(docs, "0.85"))
    assert sum(kept for *_, kept in actual) <= 3


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    base, passage, long_doc = (
        random_words(rng, n_words) for n_words in (150, 60, 30_000)
    )
    word_lists = [base] * 12 + [
        long_doc,
        long_doc[:-40],
        long_doc[:15_000] + random_words(rng, 15_000),
    ]
    for n_edits in [1, 1, 2, 3] * 12:
        edit_positions = set(rng.sample(range(150), n_edits))
        word_lists.append(
            [word + "x" * (i in edit_positions) for i, word in enumerate(base)]
        )
    word_lists += [passage + random_words(rng, rng.randint(3, 30)) for _ in range(30)]
    window_source = random_words(rng, 200)
    word_lists += [window_source[start : start + 100] for start in range(0, 100, 6)]
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    word_lists += [
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "Two\tWORDS ",
        "two words",
        "É",
        "é",
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))

    result_df = find_near_duplicate_components(
        table(spark, docs, TEXTS_SCHEMA), 0.85, block_rows=16
    )
    assert rows(result_df) == sort_rows(brute_force.near_duplicates(docs, "0.85"))


def test_null_and_duplicate_ids(spark):
    text_a = "a b c d e f g h i j k"
    text_b = "m n o p q r s t u v w"
    docs = [
        (None, text_a),
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, None),
    ]
    input_df = with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA))
    expected = brute_force.near_duplicates(docs, "0.8")
    assert rows(find_near_duplicate_components(input_df)) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(input_df)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text_a),
        (None, text_a),
        (2, text_a),
        (4, None),
    ]
    assert_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [], TEXTS_SCHEMA)).collect() == []
