"""URL filtering with allowlists and blocklists of any size, using only built-in functions.

A blocked Bloom filter of the blocklist's canonical URLs rules out nearly all unlisted pages without
a shuffle. Only the remaining candidates go through an exact hash join, which removes the false
positives.

Small sets of host and path rules are evaluated inline as a column expression. Large sets are
handled like the blocklist: each URL is exploded into the parent domains and path prefixes that
could match a rule, and these are used as join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hornwork.llm.bloom import BlockedBloomFilter
from hornwork.llm.expressions import ascii_lower
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table, store

ALLOW, BLOCK = "allow", "block"
# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"
_MAX_RULES_ON_THE_ROW = 64
_PRECEDENCE_FIELDS = ["rule_chars", "n_labels", "verdict", "rule"]


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Normalise a URL to a canonical ``host/path?query`` form.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    trailing dots and slashes, and sorts the remaining parameters. A URL without ``://`` gives the
    empty string.
    """
    host_and_port = F.substring_index(extract_host(url), "@", -1)
    host = F.rtrim(
        F.regexp_replace(host_and_port, r"^www\.|:(80|443)\z", ""), F.lit(".")
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query
    )


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rules_array.cast("array<struct<verdict:string, host:string, path:string>>")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: int = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to rows with a ``url`` column.

    A ``(verdict, host, path)`` row in ``rules`` matches its host and all subdomains, if the URL's
    path starts with the rule's path. The longest matching rule is reported in ``rule`` and
    determines the verdict. If no rule matches, a URL is blocked when it is ``listed``, meaning that
    ``blocked_urls`` has a ``url`` with the same canonical form.

    Ties between rules of equal length are broken by the longer host, then in favour of ``block``.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are
    processed in linear time without truncation. A rule with a null path matches every path; other
    list entries with nulls are ignored. Each row is classified by its URL alone, so ids and
    duplicates on either side have no effect. Other columns are preserved unless their names collide
    with the output columns. Empty lists allow everything, and empty input gives empty output.
    """
    url = F.col("url")
    base_df = pages.drop("host", "path", "rule", "listed", "verdict")
    parsed_df = base_df.select(
        url,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.struct("*").alias("row"),
    )
    with_rule_df = _with_best_rule(parsed_df, rules, bits_per_entry)
    verdict = F.coalesce("best.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW))
    return _with_blocklist_flag(with_rule_df, blocked_urls, bits_per_entry).select(
        "row.*", "host", "path", "best.rule", "listed", verdict.alias("verdict")
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _with_blocklist_flag(
    df: DataFrame, blocked_urls: DataFrame | None, bits_per_entry: int
) -> DataFrame:
    """Add the ``listed`` flag. Only rows that pass the Bloom filter are shuffled."""
    if blocked_urls is None:
        return df.withColumn("listed", F.lit(False))
    join_key = canonicalize_url(F.col("url")).alias("entry")
    blocklist = store(blocked_urls.select(join_key).where("entry != ''").distinct())
    bloom = BlockedBloomFilter.of(
        blocklist.df, "entry", blocklist.n_rows, bits_per_entry
    )
    keyed_df = df.select("*", join_key)
    flagged_blocklist = blocklist.select("entry", F.lit(True).alias("listed"))
    candidates = bloom.possible_members(keyed_df, "entry")
    joined_df = balanced_join(
        candidates, _as_hash_join_build_side(flagged_blocklist), "entry", "left"
    )
    combined_df = joined_df.unionByName(
        bloom.strangers(keyed_df, "entry"), allowMissingColumns=True
    )
    return combined_df.withColumn("listed", F.col("listed").isNotNull())


def _as_hash_join_build_side(entries: Table) -> Table:
    """Make the table the build side of a hash join, whether it is broadcast or shuffled."""
    return (
        entries if entries.is_small else entries.derive(entries.df.hint("shuffle_hash"))
    )


def _with_best_rule(df: DataFrame, rules: DataFrame, bits_per_entry: int) -> DataFrame:
    """Add ``best``: the highest-precedence matching ``rule`` and its ``verdict``, or null."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries = rules.dropna(subset=["verdict", "host"]).select(
        F.struct(host.alias("host"), path.alias("path")).alias("entry"),
        F.concat(host, path).alias("rule"),
        F.length(F.concat(host, path)).alias("rule_chars"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        "verdict",
    )
    top_rules = (
        entries.orderBy(*map(F.desc, _PRECEDENCE_FIELDS))
        .limit(_MAX_RULES_ON_THE_ROW + 1)
        .collect()
    )
    if len(top_rules) <= _MAX_RULES_ON_THE_ROW:
        return df.withColumn("best", _first_matching_rule(top_rules))
    return balanced_join(
        df, _match_rules_by_join(df, entries, bits_per_entry), "url", "left"
    )


def _first_matching_rule(rules: Sequence[Row]) -> Column:
    host = F.col("host")
    best = F.when(host == "", F.lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in rules:
        in_domain = (host == rule.entry.host) | host.endswith(f".{rule.entry.host}")
        result = F.struct(
            F.lit(rule.rule).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        best = best.when(in_domain & F.col("path").startswith(rule.entry.path), result)
    return best


def _match_rules_by_join(df: DataFrame, rules: DataFrame, bits_per_entry: int) -> Table:
    """Join against a large rule set and return ``(url, best)`` for each URL that matches a rule."""
    shape = F.struct("n_labels", F.length("entry.path").alias("path_chars"))
    entries = store(rules.distinct(), shapes=F.to_json(F.collect_set(shape)))
    bloom = BlockedBloomFilter.of(entries.df, "entry", entries.n_rows, bits_per_entry)
    lookup_keys = _build_lookup_keys(df.where("host != ''"), entries.metrics["shapes"])
    candidates = store(bloom.possible_members(lookup_keys, "entry").distinct())
    matches = balanced_join(candidates.df, _as_hash_join_build_side(entries), "entry")
    best_matches = store(
        matches.groupBy("url").agg(F.max(F.struct(*_PRECEDENCE_FIELDS)).alias("best"))
    )
    candidates.release()
    entries.release()
    return best_matches


def _build_lookup_keys(df: DataFrame, shapes_json: str) -> DataFrame:
    """Explode each URL into ``(url, entry)`` rows, one per applicable rule shape.

    A shape is a rule's host label count and path length. ``entry`` holds the URL's parent domain
    and path prefix of those lengths.
    """
    labels, path = F.col("labels"), F.col("path")
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<n_labels: int, path_chars: int>>"
    )

    def is_applicable(shape: Column) -> Column:
        return (shape["n_labels"] <= F.size(labels)) & (
            shape["path_chars"] <= F.length(path)
        )

    def build_key(shape: Column) -> Column:
        domain = F.array_join(
            F.slice(labels, -shape["n_labels"], shape["n_labels"]), "."
        )
        return F.struct(
            domain.alias("host"), F.left(path, shape["path_chars"]).alias("path")
        )

    lookup_key = F.explode(
        F.transform(F.filter(shapes, is_applicable), build_key)
    ).alias("entry")
    return df.withColumn("labels", F.split("host", r"\.")).select("url", lookup_key)
