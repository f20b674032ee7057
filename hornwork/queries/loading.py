"""Jobs that read, validate and encode the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.jobs.ingestion import ingest_dump
from hornwork.jobs.mining import encode_files
from hornwork.operators import encoding, facts, lines
from hornwork.plans.joins import lookup_values
from hornwork.plans.scratch import materialize, measure_table, scratch_path
from hornwork.queries.definitions import (
    FACT_DUMP_CTE,
    FACT_CTE,
    SCHEMA_CTE,
    TOKENS_EXPR,
)
from hornwork.sources import text
from hornwork.sources.dataset import Dataset
from hornwork.sources.files import Location
from hornwork.sources.run_files import RunFiles


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one triple per valid line of the text dump, keeping duplicates."""
    return text.read_facts(spark, Dataset(spark, data_dir).export_fact_dump())


VALID_TRIPLES_SQL = f"WITH {FACT_DUMP_CTE} SELECT * FROM stated"


def dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the knowledge base and drop rows that contain nulls."""
    return facts.dedup_facts(Dataset(spark, data_dir).table("facts"))


DISTINCT_FACTS_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"


def ingest_fact_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the text dump into a table of distinct facts, quarantining malformed lines."""
    dump = Dataset(spark, data_dir).export_fact_dump()
    return ingest_dump(spark, dump, output or scratch_path(spark))


INGESTED_FACTS_SQL = (
    f"WITH {FACT_DUMP_CTE} SELECT *, count(*) AS n_lines FROM stated GROUP BY ALL"
)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact and rule lines that would fail a strict mining run."""
    data = Dataset(spark, data_dir)
    fact_lines = data.table("fact_lines").withColumnRenamed("line_id", "line_no")
    rule_lines = lines.parse_rule_lines(data.table("rule_lines"), data.schema())
    return lines.get_line_errors(lines.parse_fact_lines(fact_lines), rule_lines)


LINE_ERRORS_SQL = f"""
WITH {SCHEMA_CTE},
names AS (SELECT coalesce(list(pred), []) AS preds FROM listed),
checked AS (
    SELECT 'facts' AS source, line_id AS line_no, line, {TOKENS_EXPR} AS t, 3 AS due, NULL AS unlisted
    FROM fact_lines
    UNION ALL
    SELECT 'rules-' || rule_type, line_no, line, {TOKENS_EXPR}, if(rule_type <= 2, 2, 3),
           list_filter({TOKENS_EXPR}, lambda name: NOT list_contains(preds, name))[1]
    FROM rule_lines, names)
SELECT source, line_no, line, if(len(t) = due, 'unlisted_predicate', 'token_count') AS reason,
       if(len(t) = due, unlisted, NULL) AS token
FROM checked WHERE len(t) > 0 AND (len(t) <> due OR unlisted IS NOT NULL)"""


def predicate_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's ID and fact count. Predicates missing from the schema get ID -1."""
    data = Dataset(spark, data_dir)
    predicates = encoding.build_predicate_dictionary(data.schema())
    return encoding.build_predicate_vocabulary(
        facts.dedup_facts(data.table("facts")), predicates
    )


PREDICATE_VOCABULARY_SQL = f"""
WITH {FACT_CTE}, {SCHEMA_CTE}
SELECT pred, coalesce(pred_id, -1) AS pred_id, count(subj) AS n_facts
FROM listed FULL JOIN fact USING (pred) GROUP BY ALL"""


def entity_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dense entity IDs, assigned in name order to be deterministic across runs and jobs."""
    triples = facts.drop_incomplete_triples(Dataset(spark, data_dir).table("facts"))
    return materialize(encoding.build_entity_dictionary(triples), output)


def _build_dictionary_cte(source_table: str) -> str:
    return f"""
dictionary AS (
    SELECT entity, row_number() OVER (ORDER BY entity) AS entity_id
    FROM (SELECT subj AS entity FROM {source_table} UNION SELECT obj FROM {source_table})),
encoded AS (
    SELECT DISTINCT coalesce(pred_id, -1) AS pred_id, s.entity_id AS subj_id,
                    o.entity_id AS obj_id, subj, obj
    FROM {source_table} LEFT JOIN listed USING (pred)
    JOIN dictionary s ON s.entity = subj JOIN dictionary o ON o.entity = obj)"""


ENTITY_DICTIONARY_SQL = f"WITH {FACT_CTE}, {SCHEMA_CTE}, {_build_dictionary_cte('fact')} SELECT * FROM dictionary"


def encode_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the knowledge base. Predicates missing from the schema get ID -1."""
    data = Dataset(spark, data_dir)
    triples = facts.drop_incomplete_triples(data.table("facts"))
    predicates = encoding.build_predicate_dictionary(data.schema())
    return encoding.encode_facts(
        triples, predicates, encoding.build_entity_dictionary(triples)
    )


ENCODED_FACTS_SQL = f"""
WITH {FACT_CTE}, {SCHEMA_CTE}, {_build_dictionary_cte("fact")}
SELECT pred_id AS pred, subj_id AS subj, obj_id AS obj FROM encoded"""


def encode_knowledge_base(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump, schema and candidates as integer IDs; return the facts with entity names."""
    run_files = RunFiles(
        Location(spark, output or scratch_path(spark))
    ).require_unused()
    encode_files(Dataset(spark, data_dir).export_input_files(), run_files)
    entity_names = measure_table(run_files.entities().select("entity_id", "entity"))
    encoded_facts = run_files.facts().select(
        *[F.col(column).alias(f"{column}_id") for column in facts.TRIPLE_COLUMNS]
    )
    return lookup_values(encoded_facts, entity_names, subj="subj_id", obj="obj_id")


ENCODED_DUMP_SQL = f"WITH {FACT_DUMP_CTE}, {SCHEMA_CTE}, {_build_dictionary_cte('dumped')} SELECT * FROM encoded"
