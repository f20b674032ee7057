"""Streaming jobs that incrementally maintain the fact and hub tables.

Each job stores its tables and checkpoint under ``output`` and returns its result table. Rerunning
a job with the same ``output`` resumes from the checkpoint. See :mod:`hornwork.streaming.runner`
for ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.operators.changes import (
    changes_to_states,
    validate_changes,
    get_latest_states,
    filter_valid_adds,
    filter_valid_changes,
)
from hornwork.operators.facts import (
    TRIPLE_COLUMNS,
    drop_incomplete_triples,
    dedup_facts,
    to_edges,
)
from hornwork.operators.lines import (
    parse_fact_lines,
    filter_invalid_rows,
    filter_valid_rows,
    drop_valid_line_text,
)
from hornwork.operators.profiling import ENTITY_POSITION_KEY, degrees
from hornwork.plans.joins import (
    anti_join,
    lookup_values,
    balanced_join,
    prefilter_by_keys,
)
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import Table, materialize, store
from hornwork.settings import MAX_DEGREE
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable
from hornwork.streaming.runner import (
    deduplicate_stream,
    foreach_batch_writer,
    create_empty_df,
    run_streams,
)

_EDITED_TRIPLES_SCHEMA = (
    "pred string, subj string, obj string, present boolean, change_id long, "
    "changed_at timestamp, n_changes long"
)


def append_new_facts(
    lines: DataFrame,
    facts: DataFrame,
    schema: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Parse and deduplicate a stream of dump ``line``s, appending the triples not in ``facts``.

    ``listed`` indicates whether the predicate is in ``schema``. Malformed lines are quarantined.
    """
    spark = lines.sparkSession
    root = Location(spark, output)
    facts_table = VersionedTable(root / "facts")
    quarantine_table = VersionedTable(root / "quarantine")
    listed_predicates = store(
        schema.select("pred", F.lit(True).alias("listed")).distinct()
    )
    facts_table.commit(
        create_empty_df(spark, "pred string, subj string, obj string, listed boolean"),
        0,
    )

    def process_batch(batch: Table, version: int) -> None:
        quarantine_table.commit(
            filter_invalid_rows(batch.df).select("line", "reason"), version
        )
        batch_facts = batch.derive(dedup_facts(filter_valid_rows(batch.df)))
        existing_facts = drop_incomplete_triples(facts).union(
            facts_table.read(version - 1).select(*TRIPLE_COLUMNS)
        )
        new_facts = lookup_values(
            anti_join(batch_facts, existing_facts, TRIPLE_COLUMNS),
            listed_predicates,
            listed="pred",
        )
        facts_table.commit(new_facts.fillna(False, "listed"), version)

    parsed_lines = drop_valid_line_text(parse_fact_lines(lines))
    run_streams(
        spark,
        foreach_batch_writer(parsed_lines, root, process_batch),
        interval=interval,
    )
    return facts_table.read()


def upsert_edited_facts(
    changes: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest change, ``present`` flag and ``n_changes`` of each edited triple.

    Invalid changes are appended to ``<output>/quarantine`` with their rejection reason.
    """
    spark = changes.sparkSession
    root = Location(spark, output)
    facts_table = VersionedTable(root / "facts", key=TRIPLE_COLUMNS)
    facts_table.commit(create_empty_df(spark, _EDITED_TRIPLES_SCHEMA), 0)

    def upsert_batch(batch: Table, version: int) -> None:
        existing_states = balanced_join(
            facts_table.read(version - 1),
            batch.select(*TRIPLE_COLUMNS).distinct(),
            TRIPLE_COLUMNS,
        )
        new_states = changes_to_states(batch.df).withColumn("n_changes", F.lit(1))
        n_changes = F.sum("n_changes").alias("n_changes")
        facts_table.commit(
            get_latest_states(existing_states.unionByName(new_states), n_changes),
            version,
        )

    quarantine_writer = (
        filter_invalid_rows(validate_changes(changes))
        .writeStream.format("parquet")
        .options(
            path=(root / "quarantine").path,
            checkpointLocation=(root / "quarantine_checkpoint").path,
        )
    )
    upsert_writer = foreach_batch_writer(
        deduplicate_stream(filter_valid_changes(changes)), root, upsert_batch, "update"
    )
    run_streams(spark, upsert_writer, quarantine_writer, interval=interval)
    return facts_table.read()


def track_hubs(
    changes: DataFrame,
    facts: DataFrame,
    output: str,
    max_degree: int = MAX_DEGREE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``pred, side, entity, start_degree, degree, crossed_at`` per hub as adds arrive.

    A new triple counts from its earliest add, so late data can move ``crossed_at`` earlier.
    ``crossed_at`` is null for an entity that was already a hub in ``facts``. Removes are ignored.
    """
    spark = changes.sparkSession
    root = Location(spark, output)
    first_adds = (
        filter_valid_adds(changes)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.min("changed_at").alias("added_at"))
    )
    adds_table = VersionedTable(root / "added", key=TRIPLE_COLUMNS)
    hubs_table = VersionedTable(root / "hubs", key=ENTITY_POSITION_KEY)

    start_degree = F.col("start_degree")
    initial_degrees = degrees(dedup_facts(facts)).withColumnRenamed(
        "degree", "start_degree"
    )
    initial_degrees = (
        VersionedTable(root / "start_degrees").commit(initial_degrees, 0).df
    )
    initial_columns = {
        "degree": start_degree,
        "crossed_at": F.lit(None).cast("timestamp"),
    }
    hubs_table.commit(
        initial_degrees.where(start_degree > max_degree).withColumns(initial_columns), 0
    )
    adds_table.commit(create_empty_df(spark, first_adds.schema), 0)

    def process_batch(batch: Table, version: int) -> None:
        new_adds = adds_table.commit(
            anti_join(batch, drop_incomplete_triples(facts), TRIPLE_COLUMNS), version
        )
        affected_keys = new_adds.derive(
            to_edges(new_adds.df).select(*ENTITY_POSITION_KEY).distinct(), growth=2
        )
        history = to_edges(adds_table.read(version))
        history = materialize(
            balanced_join(history, affected_keys, ENTITY_POSITION_KEY, "left_semi")
        )
        hubs_table.commit(
            _compute_hub_crossings(
                history,
                prefilter_by_keys(initial_degrees, affected_keys, ENTITY_POSITION_KEY),
                max_degree,
            ),
            version,
        )

    run_streams(
        spark,
        foreach_batch_writer(first_adds, root, process_batch, "update"),
        interval=interval,
    )
    return hubs_table.read()


def _compute_hub_crossings(
    history: DataFrame, initial_degrees: DataFrame, max_degree: int
) -> DataFrame:
    """Return the hubs in ``history`` with the time their degree first exceeded ``max_degree``.

    ``history`` must contain every add for each entity position it covers.
    """
    start_degree = F.col("start_degree")
    hubs = store(
        history.groupBy(*ENTITY_POSITION_KEY)
        .count()
        .join(initial_degrees, ENTITY_POSITION_KEY, "left")
        .fillna(0, "start_degree")
        .select(
            *ENTITY_POSITION_KEY,
            start_degree,
            (start_degree + F.col("count")).alias("degree"),
        )
        .where(F.col("degree") > max_degree)
    )
    earliest_adds = first_rows(
        prefilter_by_keys(history, hubs, ENTITY_POSITION_KEY),
        ENTITY_POSITION_KEY,
        ["added_at"],
        max_degree + 1,
    )
    crossings = earliest_adds.select(
        *ENTITY_POSITION_KEY, "rank", F.col("added_at").alias("crossed_at")
    )
    hubs_with_crossing_rank = hubs.df.withColumn("rank", max_degree + 1 - start_degree)
    return hubs_with_crossing_rank.join(
        crossings, [*ENTITY_POSITION_KEY, "rank"], "left"
    ).drop("rank")
