"""Knowledge base change events and their incremental effect on rule predictions.

A change has the schema ``change_id, op, pred, subj, obj, changed_at, received_at``. Rows with the
same ``change_id`` are duplicates. The latest change to a triple, ordered by ``changed_at`` and then
``change_id``, determines whether it is a fact, regardless of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.operators.codes import EntityCodes, should_encode_entities
from hornwork.operators.derivation import (
    IncrementalDeriver,
    derivations,
    label_predictions,
    plan_body_join,
    attach_rule_heads,
)
from hornwork.operators.facts import TRIPLE_COLUMNS, store_sorted
from hornwork.operators.inference import lookup_rule_by_priority
from hornwork.operators.lines import filter_valid_rows
from hornwork.operators.proving import prove_goals
from hornwork.operators.rules import COUNT_COLUMNS, RULE_PREDICATES, RuleSet
from hornwork.operators.tallying import BitmapCounter, run_scaled_counts
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import lookup_values, balanced_join, prefilter_by_keys
from hornwork.plans.scratch import (
    HIGH_COMPRESSION_CODEC,
    Table,
    materialize,
    measure_table,
    store,
)
from hornwork.plans.sieves import bloom_split

ADD = "add"
REMOVE = "remove"
_SNAPSHOT_NAMES = ["before", "after"]
# Changing this fraction of the facts affects too much of the graph for incremental updates to help.
_LARGE_EDIT_FRACTION = 0.05


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each change's validation error, or null if it is valid."""
    reason = F.when(F.col("op").isNull() | ~F.col("op").isin(ADD, REMOVE), "unknown_op")
    for column in [*TRIPLE_COLUMNS, "changed_at"]:
        reason = reason.when(F.col(column).isNull(), f"missing_{column}")
    return changes.withColumn("reason", reason)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the add and remove operations that have a complete triple and a timestamp."""
    return filter_valid_rows(validate_changes(changes))


def filter_valid_adds(changes: DataFrame) -> DataFrame:
    """Return the valid add operations."""
    return filter_valid_changes(changes).where(F.col("op") == ADD).drop("op")


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert valid changes to state rows: ``pred, subj, obj, present, change_id, changed_at``."""
    present = (F.col("op") == ADD).alias("present")
    return filter_valid_changes(changes).select(
        *TRIPLE_COLUMNS, present, "change_id", "changed_at"
    )


def get_latest_states(states: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest state of each triple, plus any extra aggregates over all its states."""
    latest_state = F.max(F.struct("changed_at", "change_id", "present")).alias("last")
    latest_df = states.groupBy(*TRIPLE_COLUMNS).agg(latest_state, *aggregates)
    extra_cols = latest_df.drop(*TRIPLE_COLUMNS, "last").columns
    return latest_df.select(
        *TRIPLE_COLUMNS,
        "last.present",
        "last.change_id",
        "last.changed_at",
        *extra_cols,
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the state of each triple after its latest valid change."""
    return get_latest_states(changes_to_states(changes))


@dataclass(frozen=True)
class FactDelta:
    """A snapshot of the facts (``before``) and the triples added or removed since (``flips``).

    ``flips`` has the schema ``pred, subj, obj, present``, where ``present`` is the new state.
    """

    before: DataFrame
    flips: Table

    @cached_property
    def graph(self) -> DataFrame:
        """All triples in either snapshot, with ``before`` and ``after`` membership flags."""
        graph = self._with_flips(self.before)
        return graph if self.flips.is_small else materialize(graph)

    @property
    def after(self) -> DataFrame:
        """The facts after applying the delta."""
        return self._with_flips(self.before).where("after").select(*TRIPLE_COLUMNS)

    def relevant_to(self, rules: RuleSet) -> FactDelta:
        """Restrict the delta to the predicates the rules use, and measure the size of ``flips``."""
        return FactDelta(
            rules.relevant(self.before), measure_table(rules.relevant(self.flips.df))
        )

    def touching(self, rules: DataFrame) -> DataFrame:
        """Return the rules that use a changed predicate. Other rules' metrics cannot change."""
        rule_preds = rules.select(
            "rule_id", F.explode(F.array(*RULE_PREDICATES)).alias("pred")
        )
        affected = rule_preds.join(self.flips.df.select("pred").distinct(), "pred")
        return rules.join(affected, "rule_id", "left_semi")

    def revised_predictions(self, deriver: IncrementalDeriver) -> Table:
        """Return the new status of each triple that was added or removed, or whose best rule changed.

        ``confidence`` and ``rule_id`` describe its best rule after the delta, and are null if no
        rule predicts it. ``was_predicted`` is whether any rule predicted it before the delta, and
        ``is_fact`` is whether it is a fact afterwards.
        """
        rules = deriver.rules
        affected = attach_rule_heads(self._affected_derivations(deriver), rules).select(
            *TRIPLE_COLUMNS
        )
        goals = affected.union(self.flips.df.select(*TRIPLE_COLUMNS)).distinct()
        proofs = prove_goals(goals, self.graph, rules, _SNAPSHOT_NAMES)
        ranked_proofs = balanced_join(
            proofs, rules.select("rule_id", "priority"), "rule_id"
        )

        old_priority, new_priority = (
            F.min(F.when(F.col(name), F.col("priority"))) for name in _SNAPSHOT_NAMES
        )
        revised = store(
            ranked_proofs.unionByName(self.flips.df, allowMissingColumns=True)
            .groupBy(*TRIPLE_COLUMNS)
            .agg(
                new_priority.alias("priority"),
                old_priority.isNotNull().alias("was_predicted"),
                (
                    ~old_priority.eqNullSafe(new_priority) | (F.count("present") > 0)
                ).alias("differs"),
            )
            .where("differs")
        )
        facts = prefilter_by_keys(self.graph.where("after"), revised, TRIPLE_COLUMNS)
        labelled = label_predictions(revised.df.drop("differs"), facts)
        predictions = lookup_rule_by_priority(labelled, rules, "confidence", "rule_id")
        return store(predictions.withColumnRenamed("known", "is_fact"))

    def score_shifts(self, rules: RuleSet) -> DataFrame:
        """Return the change in each rule's counts as ``rule_id, support, n_predictions``.

        A pair can gain or lose a derivation or a fact only if a changed triple affects both its
        endpoints. Pairs of affected entities are recounted for both snapshots in a single pass, once
        per distinct rule body. The cost of a small delta therefore depends on its neighbourhood, and
        no delta costs much more than a full rescore. For a large delta on a large graph, all pairs
        are counted using integer-encoded entities.
        """
        delta = self.relevant_to(rules)
        before = delta.before
        size = measure_table(delta.before)
        changed = delta.flips.df.select(*TRIPLE_COLUMNS)
        if (
            should_encode_entities(before, size)
            and delta.flips.n_rows >= _LARGE_EDIT_FRACTION * size.n_rows
        ):
            graph = delta._coded_graph()
            derived = derivations(graph, rules, join=plan_body_join(graph, rules))
            count_deltas = (
                BitmapCounter(rules)
                .count_shifts(derived, graph)
                .select("rule_id", *COUNT_COLUMNS)
            )
            return run_scaled_counts(
                count_deltas, graph, n_triples=size.n_rows + delta.flips.n_rows
            )
        counter, endpoints = run_concurrently(
            before.sparkSession,
            lambda: BitmapCounter(rules),
            lambda: store(
                IncrementalDeriver(rules).ends(changed, before.union(changed))
            ),
        )
        endpoint_flags = endpoints.select("entity", F.lit(True))
        flagged = lookup_values(
            before, endpoint_flags, subj_is_end="subj", obj_is_end="obj"
        )
        subgraph = materialize(
            self._with_flips(flagged.where("subj_is_end OR obj_is_end"))
        )
        count_deltas = counter.count_shifts(
            derivations(subgraph, rules, between=endpoints), subgraph
        )
        return run_scaled_counts(
            count_deltas.select("rule_id", *COUNT_COLUMNS), subgraph
        )

    def _coded_graph(self) -> DataFrame:
        """Return :attr:`graph` with integer-encoded entities."""
        before, changed = self.before, self.flips.df
        codes = EntityCodes.of(before, changed)
        encoded = FactDelta(
            codes.encode(before),
            store(codes.encode(changed), codec=HIGH_COMPRESSION_CODEC),
        )
        if encoded.flips.is_small:
            return store_sorted(encoded._with_flips(encoded.before))
        maybe_removed, unchanged = bloom_split(
            encoded.before, encoded.flips.where("NOT present"), TRIPLE_COLUMNS
        )
        graph = encoded._with_flips(maybe_removed).union(
            unchanged.select(*TRIPLE_COLUMNS, F.lit(True), F.lit(True))
        )
        return store_sorted(graph, encoded.flips.n_rows)

    def _with_flips(self, facts: DataFrame) -> DataFrame:
        """Union the given existing facts with all added ones, flagging ``before`` and ``after``."""
        removed = self.flips.where(~F.col("present"))
        existing = balanced_join(facts, removed, TRIPLE_COLUMNS, "left").select(
            *TRIPLE_COLUMNS,
            F.lit(True).alias("before"),
            F.col("present").isNull().alias("after"),
        )
        return existing.union(
            self.flips.df.where("present").select(
                *TRIPLE_COLUMNS, F.lit(False), F.lit(True)
            )
        )

    def _affected_derivations(self, deriver: IncrementalDeriver) -> DataFrame:
        return deriver.of(
            self.flips.select(*TRIPLE_COLUMNS), self.graph.select(*TRIPLE_COLUMNS)
        )
