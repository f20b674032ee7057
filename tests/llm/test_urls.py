"""Tests for URL filtering. All URLs are fictitious."""

import random
import time

import pytest
from pyspark.sql import functions as F

from hornwork.llm.bloom import BlockedBloomFilter
from hornwork.llm.queries import URL_RULES
from hornwork.llm.urls import canonicalize_url, classify_urls, create_rules_df
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from tests.comparison import sort_rows, rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    physical_plan,
    table,
    with_conflicting_columns,
)

URLS_SCHEMA = "url string"
LONG_PATH = "/es/" + "x" * 50_000
EXPECTED_VERDICTS = [
    (
        "https://example.org/es/1?a#b",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "HTTP://A.B.Example.ORG/en/19",
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:81/es/", "example.org:81", "/es/", None, "allow"),
    ("http://É.com/de/\n#x", "É.com", "/de/\n", "com/de/", "block"),
    (
        "x://com/fr/y://example.org/es/",
        "com",
        "/fr/y://example.org/es/",
        "com/fr/",
        "allow",
    ),
    ("http://telecom/de/", "telecom", "/de/", None, "allow"),
    (
        f"//://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def urls(spark, *values):
    return table(spark, [(url,) for url in values], URLS_SCHEMA)


@pytest.fixture(params=[64, 0], ids=["on the row", "looked up"])
def either_rule_plan(request, monkeypatch):
    monkeypatch.setattr("hornwork.llm.urls._MAX_RULES_ON_THE_ROW", request.param)


def test_longest_matching_rule_takes_precedence(spark, either_rule_plan):
    pages_df = with_conflicting_columns(
        urls(spark, *[case[0] for case in EXPECTED_VERDICTS * 2])
    )
    classified_df = classify_urls(pages_df, create_rules_df(spark, URL_RULES))
    assert rows(classified_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        EXPECTED_VERDICTS * 2
    )
    assert_columns_preserved(classified_df, replaced=["verdict"])


def test_url_variants_have_same_canonical_form(spark):
    variants_df = urls(
        spark,
        "https://example.net/Page?a=1&b=2",
        "HTTP://me@WWW.Example.NET.:80/Page/?utm_source=feed&b=2&&a=1&ref=x#top",
    )
    result_df = variants_df.select(canonicalize_url(F.col("url")).alias("canonical"))
    assert rows(result_df) == [("example.net/Page?a=1&b=2",)] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(F.col("id").cast("string").alias("key"), "id")
    bloom = BlockedBloomFilter.of(keys_df.where("id < 5000"), "key", 5000)
    counts_df = bloom.possible_members(keys_df, "key").agg(
        F.count_if(F.col("id") < 5000), F.count("*")
    )
    n_members, n_passed = counts_df.first()
    assert n_members == 5000 < n_passed < 5300


def test_removes_false_positives_from_saturated_bloom_filter(spark, as_at_scale):
    pages_df = urls(
        spark, *[f"https://www.example.net/{max(n, 300)}/" for n in range(900)]
    )
    blocklist_df = urls(
        spark, None, *[f"http://example.net/{n}" for n in range(0, 3000, 3)] * 2
    )
    rules_df = create_rules_df(spark, [("allow", "example.net", "/6")])
    results = classify_urls(pages_df, rules_df, blocklist_df).collect()
    assert len(results) == 900
    for row in results:
        page_number = int(row.path.strip("/"))
        assert row.listed == (page_number % 3 == 0)
        assert (row.verdict == "block") == (row.listed and page_number // 100 != 6)


def test_verdicts_match_brute_force(spark, either_rule_plan):
    rng = random.Random(0)
    url_parts = [
        ["http://", "HTTPS://", "https://me@", "//"],
        ["", "www.", "WWW.", "m."],
        ["example.org", "Example.com", "example.net", "example.net.", "é.test"],
        ["", "", "", ":80", ":443", ":8080"],
        ["", "/", "/es/", "/en/12", "/fr/a/", "/fr/a", "/de/", "/DE//"],
        ["", "?", "?b=2&a=1", "?a=1&b=2&utm_medium=x", "?REF=y", "?refer=y", "#x?z"],
    ]
    page_urls, blocked_urls = (
        ["".join(map(rng.choice, url_parts)) for _ in range(n)] for n in (900, 200)
    )
    input_dfs = (
        urls(spark, *page_urls),
        create_rules_df(spark, URL_RULES),
        urls(spark, None, *blocked_urls),
    )
    expected = brute_force.url_verdicts(page_urls, URL_RULES, blocked_urls)
    assert rows(classify_urls(*input_dfs)) == sort_rows(expected)
    assert (
        sum(listed and url not in blocked_urls for url, *_, listed, _ in expected) > 100
    )


def test_only_blocklist_candidates_are_shuffled(spark, as_at_scale, capsys):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, 4000)
    pages_df = spark.range(5000).selectExpr(
        "concat('http://example.org/es/', id) AS url", "id"
    )
    rules_df = create_rules_df(spark, URL_RULES)
    assert "Exchange" not in physical_plan(classify_urls(pages_df, rules_df), capsys)

    classified_df = classify_urls(pages_df, rules_df, pages_df.where("id < 500"))
    plan = physical_plan(classified_df, capsys)
    candidates_plan, non_candidates_plan = plan.split("\n   +- ")
    assert (
        "ShuffledHashJoin" in candidates_plan
        and "hashpartitioning(entry" not in non_candidates_plan
    )
    assert "Python" not in plan
    assert rows(classified_df.where("listed"), "id") == [(i,) for i in range(500)]


def test_very_long_urls_take_linear_time(spark):
    runs = [run * 200_000 for run in (".", "@", ":", "/", "a.", "É")]
    long_urls = [f"http://a{run}b/{run}c?{run}" for run in runs]
    pages_df = urls(spark, *long_urls)
    blocklist_df = urls(spark, long_urls[0])
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, URL_RULES), blocklist_df
    )
    start_time = time.monotonic()
    assert rows(classified_df, "listed") == [(False,)] * 5 + [(True,)]
    assert time.monotonic() - start_time < 20


def test_tied_duplicate_and_incomplete_rules(spark, either_rule_plan):
    rules = [
        *[(verdict, "tie.test", "/") for verdict in ("allow", "block", "allow")],
        ("allow", "A.test", "/"),
        ("block", "test", "/ab"),
        ("block", "any.test", None),
        (None, "other.test", "/"),
        ("block", None, "/"),
    ]
    rules_df = table(spark, rules, "verdict string, host string, path string")
    pages_df = urls(
        spark, "x://a.test/ab", "x://any.test", "x://other.test/", "x://tie.test/"
    )
    assert [
        row[1:]
        for row in rows(classify_urls(pages_df, rules_df), "url", "rule", "verdict")
    ] == [
        ("a.test/", "allow"),
        ("any.test", "block"),
        (None, "allow"),
        ("tie.test/", "block"),
    ]


def test_empty_tables(spark):
    classified_df = classify_urls(
        urls(spark, "http://example.org/es/"), create_rules_df(spark, []), urls(spark)
    )
    assert rows(classified_df, "rule", "listed", "verdict") == [(None, False, "allow")]
    assert classify_urls(urls(spark), create_rules_df(spark, URL_RULES)).collect() == []
