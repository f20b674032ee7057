"""Streaming jobs that apply rules to a change feed.

Each job stores its tables and checkpoint under ``output`` and returns its result table. Rerunning
a job with the same ``output``, facts and rules resumes from the checkpoint. ``facts`` may be raw
rows. See :mod:`hornwork.streaming.runner` for ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    seconds_between,
    utc_day,
)
from hornwork.jobs.maintenance import FactStore, ScoreStore
from hornwork.operators.body_join import BodyJoin
from hornwork.operators.changes import FactDelta, filter_valid_adds
from hornwork.operators.derivation import (
    IncrementalDeriver,
    apply_rules,
    attach_rule_heads,
)
from hornwork.operators.facts import TRIPLE_COLUMNS, dedup_facts
from hornwork.operators.rules import BODY_PREDICATES, Rules, RuleSet, with_confidence
from hornwork.plans.joins import anti_join, balanced_join, prefilter_by_keys
from hornwork.plans.scratch import Table, materialize, store
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable
from hornwork.streaming.runner import (
    deduplicate_stream,
    foreach_batch_writer,
    create_empty_df,
    run_streams,
)

_PREDICTIONS_SCHEMA = (
    "pred string, subj string, obj string, confidence double, rule_id long"
)
_PAIRS_SCHEMA = (
    "rule_id long, change_id1 long, change_id2 long, pred string, subj string, obj string, "
    "derived_at timestamp"
)
_DAILY_COUNT_COLUMNS = ["n_adds", "n_known", "n_foreseen", "n_late"]


def infer_from_adds(
    changes: DataFrame,
    facts: DataFrame,
    rules: Rules,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the predictions of scored rules that require added facts, each with its best rule.

    Both premises may come from the stream, with no limit on the time between them. Removes are
    ignored.
    """
    spark = changes.sparkSession
    root = Location(spark, output)
    rules = RuleSet.of(rules)
    deriver = IncrementalDeriver(rules)
    facts_table = VersionedTable(root / "facts")
    predictions_table = VersionedTable(root / "predictions", key=TRIPLE_COLUMNS)
    facts_table.commit(dedup_facts(rules.relevant(facts, BODY_PREDICATES)), 0)
    predictions_table.commit(create_empty_df(spark, _PREDICTIONS_SCHEMA), 0)

    def process_batch(batch: Table, version: int) -> None:
        existing_facts = facts_table.read(version - 1)
        relevant_adds = batch.derive(
            rules.relevant(batch.df, BODY_PREDICATES)
        ).distinct()
        new_facts = facts_table.commit(
            anti_join(relevant_adds, existing_facts, TRIPLE_COLUMNS), version
        )
        delta = FactDelta(
            existing_facts,
            new_facts.select(*TRIPLE_COLUMNS, F.lit(True).alias("present")),
        )
        revised = delta.revised_predictions(deriver).where("rule_id IS NOT NULL")
        existing_predictions = prefilter_by_keys(
            predictions_table.read(version - 1), revised, TRIPLE_COLUMNS
        )
        existing_predictions = existing_predictions.select(
            *TRIPLE_COLUMNS, F.col("rule_id").alias("held_rule_id")
        )
        # Skip earlier predictions missing from the table: they follow from the initial facts alone.
        upserts = revised.df.join(existing_predictions, TRIPLE_COLUMNS, "left").where(
            ~F.col("was_predicted") | (F.col("rule_id") != F.col("held_rule_id"))
        )
        predictions_table.commit(
            upserts.select(*TRIPLE_COLUMNS, "confidence", "rule_id"), version
        )

    added_triples = filter_valid_adds(changes).select(*TRIPLE_COLUMNS)
    run_streams(
        spark,
        foreach_batch_writer(added_triples, root, process_batch),
        interval=interval,
    )
    return predictions_table.read()


def track_rule_scores(
    changes: DataFrame,
    facts: DataFrame,
    rules: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each rule's counts and confidence as facts are added and removed."""
    root = Location(changes.sparkSession, output)
    fact_store = FactStore(root)
    score_store = ScoreStore(root, rules, max_degree=None)
    fact_store.create(facts)
    score_store.create(fact_store.facts(0).select(*TRIPLE_COLUMNS))

    def process_batch(batch: Table, version: int) -> None:
        score_store.update(fact_store.merge(batch.df, version), version)

    run_streams(
        root.spark,
        foreach_batch_writer(changes, root, process_batch),
        interval=interval,
    )
    return with_confidence(score_store.table.read())


def join_adds_within_gap(
    changes: DataFrame,
    rules: Rules,
    output: str,
    max_gap_seconds: int = SECONDS_PER_HOUR,
    interval: str | None = None,
) -> DataFrame:
    """Append each pair of adds that matches both atoms of a rule within ``max_gap_seconds``.

    Adds are grouped into time buckets as wide as the gap and joined only with the same and adjacent
    buckets, which avoids a cross product of all the adds of a high-degree entity.
    """
    spark = changes.sparkSession
    root = Location(spark, output)
    rules = RuleSet.of(rules)
    join = BodyJoin.from_either_atom(rules.bodies().df)
    adds_table = VersionedTable(root / "adds")
    pairs_table = VersionedTable(root / "pairs")
    output_columns = pairs_table.commit(
        create_empty_df(spark, _PAIRS_SCHEMA), 0
    ).df.columns
    period = F.col("period")

    def process_batch(batch: Table, version: int) -> None:
        new_adds = adds_table.commit(
            batch.df.withColumn("version", F.lit(version)), version
        ).df
        min_period, max_period = new_adds.agg(
            F.min(period) - 1, F.max(period) + 1
        ).first()
        candidate_adds = adds_table.read(version).where(
            period.between(min_period, max_period)
        )
        matches = _join_within_gap(join, new_adds, candidate_adds, max_gap_seconds)
        pairs_table.commit(
            attach_rule_heads(matches, rules, "rule_id").select(*output_columns),
            version,
        )

    bucketed_adds = deduplicate_stream(filter_valid_adds(changes)).select(
        *TRIPLE_COLUMNS,
        F.struct("change_id", "changed_at").alias("edit"),
        time_bucket_index("changed_at", max_gap_seconds).alias("period"),
    )
    run_streams(
        spark,
        foreach_batch_writer(bucketed_adds, root, process_batch, "update"),
        interval=interval,
    )
    return pairs_table.read()


def count_daily_hits(
    changes: DataFrame,
    facts: DataFrame,
    rules: Rules,
    output: str,
    late_after_seconds: int = SECONDS_PER_HOUR,
    interval: str | None = None,
) -> DataFrame:
    """Count total, already known, rule-predicted and late adds per UTC ``day`` and predicate.

    Known and predicted triples are based on the initial facts only. Late rows update past days.
    """
    spark = changes.sparkSession
    root = Location(spark, output)
    baseline_table = VersionedTable(root / "outlook")
    if baseline_table.latest_version() < 0:
        baseline_table.commit(
            _get_known_and_predicted_triples(materialize(dedup_facts(facts)), rules), 0
        )
    key_columns = ["day", "pred"]
    daily_table = VersionedTable(root / "daily", key=key_columns)
    counts_ddl = ", ".join(f"{name} long" for name in _DAILY_COUNT_COLUMNS)
    daily_table.commit(
        create_empty_df(spark, f"day date, pred string, {counts_ddl}"), 0
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS]
        )

    def process_batch(batch: Table, version: int) -> None:
        triple_counts = batch.df.groupBy("day", *TRIPLE_COLUMNS).agg(
            F.count("*").alias("n_adds"), F.count_if("late").alias("n_late")
        )
        labelled = triple_counts.join(
            prefilter_by_keys(baseline_table.read(), batch, TRIPLE_COLUMNS),
            TRIPLE_COLUMNS,
            "left",
        )
        hit_columns = {"n_known": F.col("known"), "n_foreseen": ~F.col("known")}
        hit_columns = {
            name: F.when(is_hit, F.col("n_adds")).otherwise(0)
            for name, is_hit in hit_columns.items()
        }
        batch_counts = store(sum_counts(labelled.withColumns(hit_columns)))
        existing_counts = balanced_join(
            daily_table.read(version - 1),
            batch_counts.select(*key_columns),
            key_columns,
            "left_semi",
        )
        daily_table.commit(
            sum_counts(batch_counts.df.unionByName(existing_counts)), version
        )

    dated_adds = deduplicate_stream(filter_valid_adds(changes)).select(
        *TRIPLE_COLUMNS,
        utc_day("changed_at").alias("day"),
        (seconds_between("changed_at", "received_at") > late_after_seconds).alias(
            "late"
        ),
    )
    run_streams(
        spark,
        foreach_batch_writer(dated_adds, root, process_batch, "update"),
        interval=interval,
    )
    return daily_table.read()


def _join_within_gap(
    join: BodyJoin, new_adds: DataFrame, candidate_adds: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Join new adds to candidate adds, which include the new ones, emitting each derivation once."""
    period = F.col("period")
    start = F.col("start")
    partner = F.col("partner")
    starts = join.starts(
        new_adds.withColumnsRenamed({"edit": "start", "version": "current"})
    )
    starts = starts.withColumn("period", F.explode(F.sequence(period - 1, period + 1)))
    partners = join.partners(candidate_adds.withColumnRenamed("edit", "partner"))
    matches = join.meet(starts, partners, also_on=["period"]).where(
        (start.change_id != partner.change_id)
        & (
            F.abs(seconds_between(start.changed_at, partner.changed_at))
            <= max_gap_seconds
        )
        # Two new adds match in both join directions, so keep only the forward match.
        & (~F.col("backwards") | (F.col("version") < F.col("current")))
    )
    return matches.select(
        "body_id",
        F.when(F.col("backwards"), partner)
        .otherwise(start)
        .change_id.alias("change_id1"),
        F.when(F.col("backwards"), start)
        .otherwise(partner)
        .change_id.alias("change_id2"),
        "subj",
        "obj",
        F.greatest(start.changed_at, partner.changed_at).alias("derived_at"),
    )


def _get_known_and_predicted_triples(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct facts and predicted triples, with ``known`` set to true for facts."""
    predicted = apply_rules(facts, rules).select(*TRIPLE_COLUMNS, F.lit(False))
    all_triples = facts.withColumn("known", F.lit(True)).union(predicted)
    return all_triples.groupBy(*TRIPLE_COLUMNS).agg(F.bool_or("known").alias("known"))
