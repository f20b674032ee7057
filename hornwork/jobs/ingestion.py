"""Ingest facts into persistent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.operators import lines
from hornwork.operators.encoding import remap_entities
from hornwork.operators.facts import TRIPLE_COLUMNS, drop_incomplete_triples, entities
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import anti_join, balanced_join
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import materialize, store
from hornwork.sources.files import Location
from hornwork.sources.text import read_fact_lines
from hornwork.sources.versioned import VersionedTable


def ingest_dump(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Deduplicate a text dump's facts and write them to ``<output>/facts`` with ``n_lines`` counts.

    Malformed lines are written to ``<output>/quarantine``, or fail the job if ``strict`` is set.
    """
    parsed_lines = read_fact_lines(spark, path)
    if strict:
        lines.require_valid_lines(parsed_lines)
    facts = (
        lines.filter_valid_rows(parsed_lines)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.count("*").alias("n_lines"))
    )
    invalid_lines = lines.filter_invalid_rows(parsed_lines).select("line", "reason")
    written_facts, _ = run_concurrently(
        spark,
        lambda: materialize(facts, f"{output}/facts"),
        lambda: invalid_lines.write.parquet(f"{output}/quarantine"),
    )
    return written_facts


class EncodedStore:
    """Append-only tables of dictionary-encoded facts and their entity dictionary."""

    def __init__(self, root: Location):
        self.dictionary = VersionedTable(root / "entities")
        self.facts = VersionedTable(root / "facts")

    def load(self, df: DataFrame) -> None:
        """Append new entities, assigning the next ids in name order, then append new facts.

        Idempotent: reloading the same rows adds no duplicates and completes an interrupted load.
        ``df`` is scanned several times, so pass a materialized table.
        """
        incoming_facts = drop_incomplete_triples(df)
        incoming_entities = store(entities(incoming_facts))

        new_entities, last_id = incoming_entities.df, 0
        if self.dictionary.latest_version() >= 0:
            existing_entities = self.dictionary.read()
            new_entities = anti_join(incoming_entities, existing_entities, ["entity"])
            last_id = existing_entities.count()
        numbered_entities = number_rows(new_entities, ["entity"], "entity_id")
        self.dictionary.commit(
            numbered_entities.withColumn("entity_id", F.col("entity_id") + last_id)
        )

        entity_ids = self.dictionary.read()
        if last_id:
            entity_ids = balanced_join(
                entity_ids, incoming_entities, "entity", "left_semi"
            )
        encoded_facts = remap_entities(
            incoming_facts, incoming_entities.derive(entity_ids, growth=2)
        )
        if self.facts.latest_version() >= 0:
            encoded_facts = anti_join(
                store(encoded_facts), self.facts.read(), TRIPLE_COLUMNS
            )
        self.facts.commit(encoded_facts)

    def entity_usage(self) -> DataFrame:
        """Return the dictionary with ``n_facts``, the number of facts referencing each entity."""
        entity_id = F.explode(F.array_distinct(F.array("subj", "obj"))).alias(
            "entity_id"
        )
        fact_counts = self.facts.read().select(entity_id).groupBy("entity_id").count()
        return self.dictionary.read().join(
            fact_counts.withColumnRenamed("count", "n_facts"), "entity_id"
        )
