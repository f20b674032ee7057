"""Incremental maintenance of stored facts, rule scores and inferred facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.jobs.provenance import bind_to_inputs
from hornwork.operators.changes import (
    FactDelta,
    validate_changes,
    get_latest_changes,
    filter_valid_changes,
)
from hornwork.operators.derivation import IncrementalDeriver
from hornwork.operators.facts import (
    TRIPLE_COLUMNS,
    drop_incomplete_triples,
    dedup_facts,
    to_edges,
)
from hornwork.operators.inference import infer_new_facts
from hornwork.operators.lines import filter_invalid_rows
from hornwork.operators.profiling import ENTITY_POSITION_KEY, degrees
from hornwork.operators.pruning import prune_rules
from hornwork.operators.rules import COUNT_COLUMNS, RULE_COLUMNS, Rules, RuleSet
from hornwork.operators.scoring import measure_all_rules
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import prefilter_by_keys
from hornwork.plans.scratch import (
    Table,
    materialize,
    measure_table,
    scratch_scope,
    store,
)
from hornwork.plans.sieves import bloom_prefilter
from hornwork.plans.tasks import bounded_tasks
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable


class FactStore:
    """Versioned knowledge base that tracks the latest change to each triple.

    Deleted triples are kept as tombstones, so a late-arriving older insert cannot restore them.
    """

    def __init__(self, root: Location):
        self.table = VersionedTable(root / "facts", key=TRIPLE_COLUMNS)
        self.quarantine = VersionedTable(root / "quarantine")

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes all changes, unless it already exists.

        Fails if the store was created from different rows.
        """
        bind_to_inputs(self.table.location, facts=drop_incomplete_triples(df))
        metadata_defaults = {
            "present": F.lit(True),
            "change_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp"),
            "flipped": F.lit(False),
        }
        if self.table.latest_version() < 0:
            with bounded_tasks(df.sparkSession, df.count()):
                self.table.commit(
                    dedup_facts(df, stored=True).withColumns(metadata_defaults),
                    version=0,
                )

    def facts(self, version: int | None = None) -> DataFrame:
        """Return ``pred, subj, obj, change_id, changed_at``; the last two are null if unedited."""
        return (
            self.table.read(version)
            .where("present")
            .select(*TRIPLE_COLUMNS, "change_id", "changed_at")
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> FactDelta:
        """Upsert a batch of changes and quarantine the invalid ones. Replaying a batch is a no-op.

        ``changes`` is scanned several times so that it only needs to be shuffled once.
        """
        version = self.table.latest_version() + 1 if version is None else version
        change_keys, _ = run_concurrently(
            changes.sparkSession,
            lambda: measure_table(
                filter_valid_changes(changes).select(*TRIPLE_COLUMNS)
            ),
            lambda: self._set_aside(
                filter_invalid_rows(validate_changes(changes)).distinct()
            ),
        )
        latest_changes = get_latest_changes(changes)
        change_order = F.struct("changed_at", "change_id")
        existing_rows = bloom_prefilter(
            self.table.read(version - 1), change_keys, TRIPLE_COLUMNS
        ).select(
            *TRIPLE_COLUMNS,
            change_order.alias("held_since"),
            F.col("present").alias("was_present"),
        )
        newer_changes = latest_changes.join(
            existing_rows, TRIPLE_COLUMNS, "left"
        ).where(
            F.col("held_since.changed_at").isNull()
            | (change_order > F.col("held_since"))
        )
        presence_changed = F.col("present") != F.coalesce("was_present", F.lit(False))
        upserts = newer_changes.select(
            *latest_changes.columns, presence_changed.alias("flipped")
        )
        with bounded_tasks(changes.sparkSession, 2 * change_keys.n_rows):
            self.table.commit(upserts, version)
        return self.edit(version)

    def edit(self, version: int) -> FactDelta:
        """Return the delta of facts inserted and deleted in ``version``."""
        changed_facts = (
            self.table.rows_of(version)
            .where("flipped")
            .select(*TRIPLE_COLUMNS, "present")
        )
        return FactDelta(self.facts(version - 1).select(*TRIPLE_COLUMNS), changed_facts)

    def catch_up(self, downstream: ScoreStore | InferredStore) -> None:
        """Apply every unprocessed version of the facts to a downstream store."""
        with scratch_scope(self.table.location.spark):
            downstream.create(self.facts(0).select(*TRIPLE_COLUMNS))
        for version in range(
            downstream.table.latest_version() + 1, self.table.latest_version() + 1
        ):
            with scratch_scope(self.table.location.spark):
                downstream.update(self.edit(version), version)

    def _set_aside(self, invalid_changes: DataFrame) -> None:
        if self.quarantine.latest_version() >= 0:
            invalid_changes = invalid_changes.join(
                self.quarantine.read(), "change_id", "left_anti"
            )
        self.quarantine.commit(invalid_changes)


class HubStore:
    """Versioned tables of entity degrees and hubs. A delta rewrites only the affected keys."""

    def __init__(self, root: Location, max_degree: int):
        self.degrees = VersionedTable(root / "degrees", key=ENTITY_POSITION_KEY)
        self.table = VersionedTable(root / "hubs", key=ENTITY_POSITION_KEY)
        self.max_degree = max_degree

    def create(self, facts: DataFrame) -> DataFrame:
        """Store the degrees of the initial facts and return the hubs."""
        return self.table.commit(
            self._hubs(self.degrees.commit(degrees(facts), 0).df), 0
        ).df

    def update(self, delta: FactDelta, version: int) -> DataFrame:
        """Apply the delta to the stored degrees and return the updated hubs."""
        net_change = F.sum(F.when(F.col("present"), 1).otherwise(-1)).alias("step")
        degree_deltas = store(
            to_edges(delta.flips.df).groupBy(*ENTITY_POSITION_KEY).agg(net_change)
        )
        old_degrees = prefilter_by_keys(
            self.degrees.read(version - 1), degree_deltas, ENTITY_POSITION_KEY
        ).toDF(*ENTITY_POSITION_KEY, "old_degree")
        new_degrees = degree_deltas.df.join(
            old_degrees, ENTITY_POSITION_KEY, "left"
        ).fillna(0, "old_degree")
        new_degrees = materialize(
            new_degrees.withColumn("degree", F.col("old_degree") + F.col("step"))
        )
        hub_updates = new_degrees.where(
            F.greatest("old_degree", "degree") > self.max_degree
        )
        run_concurrently(
            new_degrees.sparkSession,
            lambda: self.degrees.commit(
                new_degrees.select(*ENTITY_POSITION_KEY, "degree"), version
            ),
            lambda: self.table.commit(
                hub_updates.select(*ENTITY_POSITION_KEY, "degree"), version
            ),
        )
        return materialize(self._hubs(self.table.read(version)))

    def _hubs(self, degrees_df: DataFrame) -> DataFrame:
        return degrees_df.where(F.col("degree") > self.max_degree)


class ScoreStore:
    """Versioned ``rule_id, support, n_predictions`` per rule; pruned rules have null counts.

    ``max_degree=None`` disables pruning. Counts are updated incrementally from the changed facts.
    Only a rule that is no longer pruned is rescored from scratch, as it has no counts to update.
    """

    def __init__(self, root: Location, rules: DataFrame, max_degree: int | None):
        self.table = VersionedTable(root / "scores", key=["rule_id"])
        self.rules = materialize(rules.select(*RULE_COLUMNS))
        self.hubs = None if max_degree is None else HubStore(root, max_degree)
        bind_to_inputs(self.table.location, rules=self.rules, max_degree=max_degree)

    def create(self, facts: DataFrame) -> None:
        """Score all rules on the initial facts, unless the table is already initialized."""
        if self.table.latest_version() < 0:
            unpruned_rules = (
                prune_rules(self.rules, self.hubs.create(facts))
                if self.hubs
                else self.rules
            )
            self.table.commit(
                self._padded(measure_all_rules(facts, unpruned_rules), self.rules),
                version=0,
            )

    def update(self, delta: FactDelta, version: int) -> None:
        """Upsert the counts changed by the delta, unless ``version`` is already committed."""
        if self.table.latest_version() < version:
            old_scores = self.table.read(version - 1)
            changed_scores = self._differing(
                old_scores, self._rescore(delta, old_scores, version)
            )
            self.table.commit(changed_scores.select("rule_id", *COUNT_COLUMNS), version)

    def changes(self) -> DataFrame:
        """Return the counts that differ from version 0, with the originals in ``old_*`` columns."""
        return self._differing(self.table.read(0), self.table.read())

    def _rescore(
        self, delta: FactDelta, old_scores: DataFrame, version: int
    ) -> DataFrame:
        affected_rules = delta.touching(self.rules)
        unpruned_rules = (
            prune_rules(affected_rules, self.hubs.update(delta, version))
            if self.hubs
            else affected_rules
        )
        was_pruned = F.col("support").isNull()
        active_rules = store(
            unpruned_rules.join(old_scores, "rule_id"), n_revived=F.count_if(was_pruned)
        )
        scored_rules = active_rules.df.where(~was_pruned)
        reactivated_rules = active_rules.df.where(was_pruned).select(*RULE_COLUMNS)
        scoring_tasks = [lambda: delta.score_shifts(RuleSet.of(scored_rules))]
        if active_rules.metrics["n_revived"]:
            scoring_tasks.append(
                lambda: self._score_afresh(delta, RuleSet.of(reactivated_rules))
            )
        partial_counts = scored_rules.select("rule_id", *COUNT_COLUMNS)
        for counts in run_concurrently(partial_counts.sparkSession, *scoring_tasks):
            partial_counts = partial_counts.union(counts)
        totals = partial_counts.groupBy("rule_id").agg(
            *[F.sum(column).alias(column) for column in COUNT_COLUMNS]
        )
        return self._padded(totals, affected_rules)

    @staticmethod
    def _score_afresh(delta: FactDelta, rules: RuleSet) -> DataFrame:
        facts = materialize(delta.relevant_to(rules).after)
        return materialize(
            measure_all_rules(facts, rules).select("rule_id", *COUNT_COLUMNS)
        )

    @staticmethod
    def _differing(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
        old_scores = old_scores.withColumnsRenamed(
            {column: f"old_{column}" for column in COUNT_COLUMNS}
        )
        is_unchanged = " AND ".join(
            f"{column} <=> old_{column}" for column in COUNT_COLUMNS
        )
        return old_scores.join(new_scores, "rule_id").where(f"NOT ({is_unchanged})")

    @staticmethod
    def _padded(scores: DataFrame, rules: DataFrame) -> DataFrame:
        return rules.select("rule_id").join(
            scores.select("rule_id", *COUNT_COLUMNS), "rule_id", "left"
        )


class InferredStore:
    """Versioned table of the new triples inferred in one step, each with its best rule."""

    def __init__(self, root: Location, rules: Rules):
        self.table = VersionedTable(root / "inferred", key=TRIPLE_COLUMNS)
        self.rules = RuleSet.of(rules)
        bind_to_inputs(
            self.table.location, rules=self.rules.df.select(*RULE_COLUMNS, "confidence")
        )

    def create(self, facts: DataFrame) -> None:
        """Run inference on the initial facts, unless the table is already initialized."""
        if self.table.latest_version() < 0:
            self.table.commit(infer_new_facts(facts, self.rules), version=0)

    def inferred(self, version: int | None = None) -> DataFrame:
        """Return ``pred, subj, obj, confidence, rule_id``, skipping tombstones (null ``rule_id``)."""
        return self.table.read(version).where(F.col("rule_id").isNotNull())

    def update(self, delta: FactDelta, version: int) -> None:
        """Recompute the affected triples and upsert the differences, at most once per version."""
        if self.table.latest_version() < version:
            predictions = delta.revised_predictions(IncrementalDeriver(self.rules))
            value_cols = [
                F.when(~F.col("is_fact"), F.col(c)).alias(c)
                for c in ("confidence", "rule_id")
            ]
            changed_rows = self._differing(
                predictions.select(*TRIPLE_COLUMNS, *value_cols), version - 1
            )
            self.table.commit(changed_rows.drop("old_rule_id"), version)

    def changes(self) -> DataFrame:
        """Return triples that differ from version 0, with ``action, old_rule_id, new_rule_id``."""
        old_rule_id = F.col("old_rule_id")
        new_rule_id = F.col("rule_id")
        action = (
            F.when(old_rule_id.isNull(), "insert")
            .when(new_rule_id.isNull(), "delete")
            .otherwise("update")
        )
        changed_rows = self._differing(measure_table(self.table.read()), 0)
        return changed_rows.select(
            *TRIPLE_COLUMNS,
            action.alias("action"),
            old_rule_id,
            new_rule_id.alias("new_rule_id"),
        )

    def _differing(self, current: Table, version: int) -> DataFrame:
        """Return rows whose ``rule_id`` differs from ``old_rule_id``, its value at ``version``."""
        old_rows = prefilter_by_keys(self.inferred(version), current, TRIPLE_COLUMNS)
        old_rows = old_rows.select(
            *TRIPLE_COLUMNS, F.col("rule_id").alias("old_rule_id")
        )
        return current.df.join(old_rows, TRIPLE_COLUMNS, "left").where(
            "NOT old_rule_id <=> rule_id"
        )
