"""Test that prefilters drop most rows before a shuffle without changing the result."""

import pytest

from hornwork.jobs import maintenance
from hornwork.plans.scratch import store
from hornwork.plans.sieves import bloom_prefilter, deduplicate_by_hash
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from hornwork.sources.dataset import SCHEMAS
from hornwork.sources.files import Location
from tests import samples
from tests.comparison import sort_rows, rows
from tests.spying import capture_calls

FACTS = [("p", f"s{n}", f"o{n}") for n in range(4000)]


@pytest.fixture
def limit_broadcasts(spark):
    yield lambda n_bytes: spark.conf.set(MAX_BROADCAST_BYTES_KEY, n_bytes)
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


@pytest.mark.parametrize(
    "limit, most", [(0, 4000), (500, 3000), (5000, 800), (50_000, 400)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, limit_broadcasts, limit, most
):
    limit_broadcasts(limit)
    lookup_keys = store(spark.range(0, 4000, 10).selectExpr("int(id) AS id"))
    filtered_rows = rows(bloom_prefilter(spark.range(4000), lookup_keys, ["id"]))
    assert set(rows(lookup_keys.df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most


@pytest.mark.parametrize("limit", [0, 200, 50_000])
def test_deduplicate_by_hash_is_exact(spark, limit_broadcasts, limit):
    limit_broadcasts(limit)
    # Hashing skips nulls, so the last two rows produce a hash collision.
    input_rows = [
        *FACTS,
        *FACTS[:100],
        *[(None, None, None)] * 3,
        ("p", None, "a"),
        ("p", "a", None),
    ]
    assert rows(
        deduplicate_by_hash(samples.make_facts_df(spark, input_rows))
    ) == sort_rows(set(input_rows))


def test_fact_store_prefilters_to_duplicate_and_changed_facts_before_shuffle(
    spark, tmp_path, limit_broadcasts
):
    limit_broadcasts(5000)
    facts_df = samples.make_facts_df(spark, FACTS + FACTS[:100])
    removals = [
        (n, "remove", *FACTS[n], samples.START, samples.START) for n in range(400)
    ]
    changes_df = samples.make_df(spark, removals, SCHEMAS["fact_changes"])
    fact_store = maintenance.FactStore(Location(spark, str(tmp_path)))
    [(distinct_input_df,)] = capture_calls(
        type(facts_df), "distinct", lambda: fact_store.create(facts_df)
    )
    join_calls = capture_calls(
        type(facts_df), "join", lambda: fact_store.merge(changes_df)
    )
    [existing_df] = [
        right for _, right, *_ in join_calls if "was_present" in right.columns
    ]
    assert distinct_input_df.count() < 800
    assert existing_df.count() < 800
    assert rows(fact_store.facts().select(*facts_df.columns)) == sorted(FACTS[400:])
