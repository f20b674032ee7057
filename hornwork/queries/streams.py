"""Streaming jobs that process all currently available input files.

Rerunning a job with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hornwork.plans.scratch import scratch_path
from hornwork.queries.definitions import (
    RULE_BOOK_CTE,
    FACT_DUMP_CTE,
    CHANGES_CTE,
    UPDATED_FACTS_CTE,
    FACT_CTE,
    INFERENCE_CTE,
    SCHEMA_CTE,
    TRUSTED_INFERENCE_CTE,
    build_rule_application_ctes,
    build_inference_ctes,
)
from hornwork.sources.dataset import Dataset
from hornwork.sources.text import read_dump_stream
from hornwork.streaming import facts, rules
from hornwork.streaming.runner import run_streams


def stream_ingest_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the fact dump as text files and append the facts that are not already stored."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark)
    landing_dir = f"{output}/arrivals"
    writer = dataset.stream("fact_lines").select("line").writeStream.format("text")
    writer = writer.options(
        path=landing_dir, checkpointLocation=f"{landing_dir}_checkpoint"
    )
    run_streams(spark, writer, interval=None)
    lines = read_dump_stream(spark, landing_dir)
    return facts.append_new_facts(
        lines, dataset.table("facts"), dataset.schema(), output
    )


NEW_FACTS_SQL = f"""
WITH {FACT_CTE}, {FACT_DUMP_CTE}, {SCHEMA_CTE}
SELECT *, pred IN (SELECT pred FROM listed) AS listed
FROM (SELECT * FROM dumped EXCEPT SELECT * FROM fact)"""


def stream_upsert_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed triple, handling late and duplicate events."""
    changes = Dataset(spark, data_dir).stream("fact_changes")
    return facts.upsert_edited_facts(changes, output or scratch_path(spark))


EDITED_TRIPLES_SQL = f"""
WITH {CHANGES_CTE},
counted AS (SELECT pred, subj, obj, count(*) AS n_changes FROM edit GROUP BY ALL)
SELECT pred, subj, obj, op = 'add' AS present, change_id,
       changed_at AT TIME ZONE 'UTC' AS changed_at, n_changes
FROM last_edit JOIN counted USING (pred, subj, obj)"""


def stream_hub_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the hub list, recording when each entity became a hub."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark)
    return facts.track_hubs(
        dataset.stream("fact_changes"), dataset.table("facts"), output
    )


HUB_CROSSINGS_SQL = f"""
WITH {FACT_CTE}, {CHANGES_CTE},
dated AS (
    SELECT pred, subj, obj, min(changed_at) AT TIME ZONE 'UTC' AS added_at
    FROM edit ANTI JOIN fact USING (pred, subj, obj) WHERE op = 'add' GROUP BY pred, subj, obj
    UNION ALL SELECT *, NULL FROM fact),
arrival AS (
    SELECT pred, 'subj' AS side, subj AS entity, added_at FROM dated
    UNION ALL SELECT pred, 'obj', obj, added_at FROM dated)
SELECT pred, side, entity, count(*) - count(added_at) AS start_degree, count(*) AS degree,
       list(added_at ORDER BY added_at NULLS FIRST)[101] AS crossed_at
FROM arrival GROUP BY pred, side, entity HAVING degree > 100"""


def stream_infer_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally infer new predictions from the trusted rules as facts are added."""
    dataset = Dataset(spark, data_dir)
    changes = dataset.stream("fact_changes")
    output = output or scratch_path(spark)
    return rules.infer_from_adds(
        changes, dataset.table("facts"), dataset.trusted_rules(), output
    )


INCREMENTAL_PREDICTIONS_SQL = f"""
WITH {TRUSTED_INFERENCE_CTE}, {CHANGES_CTE},
enlarged AS MATERIALIZED (
    SELECT * FROM fact UNION SELECT pred, subj, obj FROM edit WHERE op = 'add'),
{build_inference_ctes("trusted", "enlarged", tag="_after")}
SELECT pred, subj, obj, confidence, rule_id
FROM inferred_after ANTI JOIN inferred USING (pred, subj, obj)"""


def stream_rule_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the rule book's support and confidence as facts are added and removed."""
    dataset = Dataset(spark, data_dir)
    changes = dataset.stream("fact_changes")
    output = output or scratch_path(spark)
    return rules.track_rule_scores(
        changes, dataset.table("facts"), dataset.rule_book(), output
    )


CURRENT_SCORES_SQL = f"""
WITH {FACT_CTE}, {RULE_BOOK_CTE}, {UPDATED_FACTS_CTE}, {build_rule_application_ctes("book", "edited")}
SELECT rule_id, coalesce(support, 0) AS support, coalesce(n_predictions, 0) AS n_predictions,
       stats.confidence
FROM book LEFT JOIN stats USING (rule_id)"""


def stream_paired_derivations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find pairs of add events at most an hour apart that match the body of a rule book rule."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark)
    return rules.join_adds_within_gap(
        dataset.stream("fact_changes"), dataset.rule_book(), output
    )


PAIRED_ADDS_SQL = f"""
WITH {RULE_BOOK_CTE}, {CHANGES_CTE},
opening AS MATERIALIZED (
    SELECT rule_id, head, change_id, changed_at, if(rule_type IN (3, 5), subj, obj) AS via,
           if(rule_type IN (3, 5), obj, subj) AS other
    FROM book JOIN edit ON pred = body1 WHERE rule_type >= 3 AND op = 'add'),
closing AS MATERIALIZED (
    SELECT rule_id, change_id, changed_at, if(rule_type IN (3, 4), subj, obj) AS via,
           if(rule_type IN (3, 4), obj, subj) AS other
    FROM book JOIN edit ON pred = body2 WHERE op = 'add')
SELECT rule_id, a.change_id AS change_id1, b.change_id AS change_id2, head AS pred,
       a.other AS subj, b.other AS obj,
       greatest(a.changed_at, b.changed_at) AT TIME ZONE 'UTC' AS derived_at
FROM opening a JOIN closing b USING (rule_id, via)
WHERE a.change_id <> b.change_id
  AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 3600000000"""


def stream_daily_prediction_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the incoming facts that the rule book predicted, by day and predicate."""
    dataset = Dataset(spark, data_dir)
    changes = dataset.stream("fact_changes")
    output = output or scratch_path(spark)
    return rules.count_daily_hits(
        changes, dataset.table("facts"), dataset.rule_book(), output
    )


DAILY_HITS_SQL = f"""
WITH {INFERENCE_CTE}, {CHANGES_CTE}
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS day, pred, count(*) AS n_adds,
       count(f.pred) AS n_known, count(*) FILTER (NOT known) AS n_foreseen,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM edit LEFT JOIN fact f USING (pred, subj, obj) LEFT JOIN inferred USING (pred, subj, obj)
WHERE op = 'add' GROUP BY ALL"""
