"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hornwork.llm import mixing
from hornwork.llm.mixing import (
    compute_capped_targets,
    find_golden_ratio_step,
    plan_mix,
    resample_documents,
    schedule_slots,
)
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import assert_columns_preserved, table, with_conflicting_columns

SOURCE_TEXTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"big": 2, "mid": 2, "tiny": 5, None: 1, "blank": 3}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["big"] * 200 + ["mid"] * 60 + ["tiny"] * 3 + [None] * 50 + ["unwanted"] * 5
    )
    records = [
        (n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)
    ]
    records += [(400, "blank", None), (401, "blank", " "), (402, "big", "")]
    records.append((403, "mid", "w\n" * 900))
    return with_conflicting_columns(table(spark, records, SOURCE_TEXTS_SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, share=1.0, block_words=16)


def test_targets_are_capped_and_excess_is_redistributed():
    assert compute_capped_targets([10, 100, 890], [5, 2, 1], 1.5, 2) == [20, 200, 1280]
    assert compute_capped_targets([10, 490, 500], [5, 3, 1], 1, 2) == [20, 735, 245]
    assert compute_capped_targets([10, 0, 30], [1, 1, 0], 5, 2) == [20, 0, 0]
    with pytest.raises(ValueError, match="weight"):
        compute_capped_targets([1], [-1], 1, 2)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    n_blocks = np.array([5000, 0, 1997, 1, 1003, 64])
    _, sources, blocks = np.array(rows(schedule_slots(spark, n_blocks))).T
    for source, count in enumerate(n_blocks):
        source_mask = sources == source
        assert (
            blocks[source_mask].tolist() == list(range(source_mask.sum()))
            and source_mask.sum() == count
        )
        expected_counts = np.arange(1, len(source_mask) + 1) * count / n_blocks.sum()
        assert abs(source_mask.cumsum() - expected_counts).max() < 5


def test_each_source_meets_its_target(docs, mix):
    result_rows = mix.documents().collect()
    assert sorted(row.doc_id for row in result_rows) == [
        row[0] for row in rows(docs, "doc_id")
    ]
    by_source = defaultdict(list)
    for row in result_rows:
        by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result_rows))
    assert targets["big"] == targets["mid"] == 2 * targets[None]
    assert targets["tiny"] == 2 * by_source["tiny"][0].source_size
    assert targets["blank"] == targets["unwanted"] == 0
    for source, source_rows in by_source.items():
        assert sum(row.taken for row in source_rows) == round(targets[source])
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= 2 and max(epochs) - min(epochs) <= 1


def compute_expected_schedule(mix) -> list[tuple]:
    """Return ``(slot, doc_id, epoch)`` for each word the brute-force schedule samples from the layout."""
    layout = mix.layout.orderBy("source_no", "fingerprint").collect()
    quotas = {row.source_no: row.quota for row in layout}
    streams = defaultdict(list)
    for epoch in range(2):
        for row in layout:
            streams[row.source_no] += [(row.doc_id, epoch)] * row.size
    n_blocks = [-(-quota // 16) for quota in quotas.values()]
    schedule = brute_force.golden_ratio_schedule(
        n_blocks, find_golden_ratio_step(sum(n_blocks))
    )
    return [
        (slot, *doc_epoch)
        for slot, (source, block) in enumerate(schedule)
        for doc_epoch in streams[source][
            16 * block : min(16 * block + 16, quotas[source])
        ]
    ]


def test_slots_and_sampled_word_counts_match_brute_force(mix):
    slots = defaultdict(list)
    for slot, doc_id, _ in compute_expected_schedule(mix):
        slots[doc_id].append(slot)
    for row in mix.documents().collect():
        assert (row.taken, row.slots) == (
            len(slots[row.doc_id]),
            sorted(set(slots[row.doc_id])),
        )


def test_resampled_slots_and_epochs_match_brute_force(docs, mix):
    slots = defaultdict(list)
    sizes = dict(rows(mix.layout, "doc_id", "size"))
    for slot, doc_id, epoch in compute_expected_schedule(mix):
        slots[doc_id, epoch].append(slot)
    expected = [
        (*doc_epoch, word_slots[0])
        for doc_epoch, word_slots in slots.items()
        if 2 * len(word_slots) >= sizes[doc_epoch[0]]
    ]
    result_df = resample_documents(docs, WEIGHTS, block_words=16)
    assert rows(result_df, "doc_id", "epoch", "mix_slot") == sorted(expected)


def test_sampled_word_counts_depend_on_point_sequence(docs, mix, monkeypatch):
    monkeypatch.setattr(
        mixing, "golden_point", lambda slot, n: F.pmod(F.xxhash64(slot), F.lit(n))
    )
    hashed_mix_df = plan_mix(docs, WEIGHTS, block_words=16).documents()
    assert rows(hashed_mix_df, "doc_id", "taken") != rows(
        mix.documents(), "doc_id", "taken"
    )


@pytest.mark.parametrize("n_slots", [1, 2, 610, 2**20, 9_699_690])
def test_step_approximates_golden_ratio_and_is_coprime_with_slot_count(n_slots):
    step = find_golden_ratio_step(n_slots)
    assert np.gcd(step, n_slots) == 1 and abs(step - 0.6180339887 * n_slots) < 65


def test_pieces_fill_fixed_size_blocks_and_use_each_word_once_per_epoch(mix):
    pieces_by_slot = defaultdict(list)
    usage_counts = Counter()
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(
            prev.n_words for prev in pieces_by_slot[piece.slot]
        )
        assert piece.first_word + piece.n_words <= piece.size
        pieces_by_slot[piece.slot].append(piece)
        usage_counts.update(
            (piece.doc_id, piece.first_word + n) for n in range(piece.n_words)
        )
    assert all(
        len({piece.source for piece in block}) == 1 for block in pieces_by_slot.values()
    )
    partial_block_sources = [
        block[0].source
        for block in pieces_by_slot.values()
        if sum(p.n_words for p in block) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    assert set(usage_counts.values()) == {1, 2}


def test_mix_depends_on_seed_but_not_on_partitioning(docs, mix):
    repartitioned_mix = plan_mix(docs.repartition(7), WEIGHTS, block_words=16)
    assert rows(repartitioned_mix.pieces) == rows(mix.pieces)
    assert rows(plan_mix(docs, WEIGHTS, block_words=16, seed=1).pieces) != rows(
        mix.pieces
    )


def test_resampling_repeats_whole_rows_with_null_or_duplicate_ids(spark):
    records = [
        (None, "a", "x y"),
        (1, "a", "z"),
        (1, "a", "z"),
        (2, "a", None),
        (3, "b", "p q r s"),
    ]
    resampled_df = resample_documents(
        with_conflicting_columns(table(spark, records, SOURCE_TEXTS_SCHEMA)), {"a": 1}
    )
    assert rows(resampled_df, "doc_id", "text") == [(None, "x y")] * 2 + [(1, "z")] * 4
    assert_columns_preserved(resampled_df)


def test_handles_empty_input(spark):
    assert (
        resample_documents(table(spark, [], SOURCE_TEXTS_SCHEMA), WEIGHTS).collect()
        == []
    )
