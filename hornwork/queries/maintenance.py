"""Jobs that incrementally update stored tables from the change feed.

When rerun with the same ``output`` after new changes arrive, a job processes only the changes that
are not yet reflected in the facts stored there.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.jobs.ingestion import EncodedStore
from hornwork.jobs.maintenance import FactStore, InferredStore, ScoreStore
from hornwork.operators.changes import filter_valid_adds
from hornwork.operators.facts import TRIPLE_COLUMNS, diff_facts
from hornwork.operators.lines import extract_valid_triples
from hornwork.operators.rules import COUNT_COLUMNS, RuleSet
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.queries.definitions import (
    FACT_DUMP_CTE,
    CHANGES_CTE,
    UPDATED_FACTS_CTE,
    FACT_CTE,
    MINING_CTE,
    TRUSTED_INFERENCE_CTE,
    build_rule_application_ctes,
    build_inference_ctes,
)
from hornwork.settings import MAX_DEGREE
from hornwork.sources.dataset import Dataset
from hornwork.sources.files import Location

SECOND_BATCH_START = datetime(2025, 3, 17, tzinfo=UTC)


def diff_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the adds and removes that turn the knowledge base into the snapshot in the dump."""
    data = Dataset(spark, data_dir)
    changes = diff_facts(
        data.table("facts"), extract_valid_triples(data.table("fact_lines"))
    )
    return materialize(changes, output)


SNAPSHOT_DIFF_SQL = f"""
WITH {FACT_CTE}, {FACT_DUMP_CTE}
SELECT *, 'add' AS op FROM (SELECT * FROM dumped EXCEPT SELECT * FROM fact)
UNION ALL SELECT *, 'remove' FROM (SELECT * FROM fact EXCEPT SELECT * FROM dumped)"""


def merge_fact_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_start: datetime = SECOND_BATCH_START,
) -> DataFrame:
    """Store the knowledge base and merge the changes into it in two batches."""
    data = Dataset(spark, data_dir)
    fact_store = FactStore(Location(spark, output or scratch_path(spark)))
    fact_store.create(data.table("facts"))
    is_first_batch = F.col("received_at") < second_batch_start
    for batch_filter in (is_first_batch, ~is_first_batch):
        fact_store.merge(data.table("fact_changes").where(batch_filter))
    return fact_store.facts()


MERGED_FACTS_SQL = f"""
WITH {FACT_CTE}, {CHANGES_CTE}
SELECT pred, subj, obj, change_id, changed_at AT TIME ZONE 'UTC' AS changed_at
FROM fact FULL JOIN last_edit USING (pred, subj, obj) WHERE op IS DISTINCT FROM 'remove'"""


def extend_encoded_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the knowledge base, then load the added facts, preserving existing entity IDs."""
    data = Dataset(spark, data_dir)
    encoded_store = EncodedStore(Location(spark, output or scratch_path(spark)))
    encoded_store.load(data.table("facts"))
    encoded_store.load(filter_valid_adds(data.table("fact_changes")))
    entity_id = F.col("entity_id")
    old_id = F.when(entity_id <= encoded_store.dictionary.rows_of(0).n_rows, entity_id)
    return encoded_store.entity_usage().select(
        "entity", old_id.alias("old_id"), entity_id, "n_facts"
    )


EXTENDED_DICTIONARY_SQL = f"""
WITH {FACT_CTE}, {CHANGES_CTE},
loaded AS (
    SELECT pred, subj, obj, bool_and(is_new) AS is_new
    FROM (SELECT *, false AS is_new FROM fact
          UNION ALL SELECT pred, subj, obj, true FROM edit WHERE op = 'add')
    GROUP BY ALL),
named AS (
    SELECT entity, bool_and(is_new) AS is_new, count(*) AS n_facts
    FROM (SELECT unnest(list_distinct([subj, obj])) AS entity, is_new FROM loaded) GROUP BY entity),
numbered AS (SELECT *, row_number() OVER (ORDER BY is_new, entity) AS entity_id FROM named)
SELECT entity, if(is_new, NULL, entity_id) AS old_id, entity_id, n_facts FROM numbered"""


def rescore_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the candidate rules' scores, apply the changes, and return the scores that changed."""
    data = Dataset(spark, data_dir)
    root = Location(spark, output or scratch_path(spark))
    score_store = ScoreStore(root, data.candidates(), MAX_DEGREE)
    fact_store = FactStore(root)
    fact_store.create(data.table("facts"))
    initial_facts = fact_store.facts(0).select(*TRIPLE_COLUMNS)
    run_concurrently(
        spark,
        lambda: score_store.create(initial_facts),
        lambda: fact_store.merge(data.table("fact_changes")),
    )
    fact_store.catch_up(score_store)
    return score_store.changes().withColumnsRenamed(
        {column: f"new_{column}" for column in COUNT_COLUMNS}
    )


CHANGED_SCORES_SQL = f"""
WITH {MINING_CTE}, {UPDATED_FACTS_CTE}, {build_rule_application_ctes("candidate", "edited", prune=True, tag="_after")},
earlier AS (
    SELECT rule_id, coalesce(support, 0) AS old_support,
           coalesce(n_predictions, 0) AS old_n_predictions
    FROM kept LEFT JOIN stats USING (rule_id)),
later AS (
    SELECT rule_id, coalesce(support, 0) AS new_support,
           coalesce(n_predictions, 0) AS new_n_predictions
    FROM kept_after LEFT JOIN stats_after USING (rule_id))
SELECT * FROM earlier FULL JOIN later USING (rule_id)
WHERE old_support IS DISTINCT FROM new_support
   OR old_n_predictions IS DISTINCT FROM new_n_predictions"""


def maintain_inferred_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the facts inferred by trusted rules, apply the changes, and return the changelog."""
    data = Dataset(spark, data_dir)
    root = Location(spark, output or scratch_path(spark))
    rules = RuleSet.of(data.trusted_rules())
    inferred_store = InferredStore(root, rules)
    fact_store = FactStore(root)
    fact_store.create(rules.relevant(data.table("facts")))
    fact_store.merge(rules.relevant(data.table("fact_changes")))
    fact_store.catch_up(inferred_store)
    return inferred_store.changes()


REVISED_INFERENCES_SQL = f"""
WITH {TRUSTED_INFERENCE_CTE}, {UPDATED_FACTS_CTE}, {build_inference_ctes("trusted", "edited", tag="_after")},
earlier AS (SELECT pred, subj, obj, rule_id AS old_rule_id FROM inferred WHERE NOT known),
later AS (SELECT pred, subj, obj, rule_id AS new_rule_id FROM inferred_after WHERE NOT known)
SELECT pred, subj, obj,
       CASE WHEN old_rule_id IS NULL THEN 'insert' WHEN new_rule_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_rule_id, new_rule_id
FROM earlier FULL JOIN later USING (pred, subj, obj)
WHERE old_rule_id IS DISTINCT FROM new_rule_id"""
