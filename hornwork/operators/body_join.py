"""Evaluate all two-atom bodies of a rule set with a single equi-join.

A *route* is a traversal of a body from one atom to the other: it joins a start fact ``near - via``
to a partner fact ``via - far``. Start facts are replicated once per route. Partner facts are shared
by all routes that end in their position, so they are shuffled at most twice regardless of the
number of rules. Those routes have the same ``slot``, and the join key is ``via, slot``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.functions.shapes import (
    entity_columns_by_side,
    ends,
    has_two_atoms,
    get_join_side,
)
from hornwork.operators.profiling import POSITION_KEY
from hornwork.operators.rules import BODY_COLUMNS
from hornwork.plans.joins import balanced_join, prefilter_by_keys, pairing_join
from hornwork.plans.scratch import Table, estimate_row_bytes, store

_JOIN_KEY = ["via", "slot"]
_SIZE_UNITS = ("rows", "bytes")
# Sized so a task can sort both join sides, and usually aggregate the output, without spilling.
_ROWS_PER_TASK = 1_000_000


def compute_predicate_sizes(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``pred, size`` (``rows`` and ``bytes``) per predicate, plus any extra aggregates."""
    size = F.struct(
        F.count("*").alias("rows"), F.sum(estimate_row_bytes(facts)).alias("bytes")
    )
    return facts.groupBy("pred").agg(size.alias("size"), *aggregates)


@dataclass(frozen=True)
class BodyJoin:
    """A join plan for rule bodies: their routes, and methods to build and join the two sides.

    ``settings`` lists extra columns of the bodies. They are propagated to both sides, and routes
    share a slot only if these columns match. ``key_sizes`` is set by :meth:`sized_by`.
    """

    routes: Table
    settings: list[str]
    key_sizes: DataFrame | None = None

    @classmethod
    def from_smaller_atom(cls, bodies: DataFrame, sizes: DataFrame) -> BodyJoin:
        """Plan one route per body, starting from the atom that is cheaper to replicate.

        ``sizes`` is the output of :func:`compute_predicate_sizes`.
        """
        setting_cols = _get_setting_columns(bodies)
        for atom in (1, 2):
            bodies = bodies.join(
                sizes.toDF(f"body{atom}", f"size{atom}"), f"body{atom}"
            )
        oriented = bodies.withColumn("backwards", F.col("size2") < F.col("size1"))
        partner_size = F.when(F.col("leads_slot"), F.greatest("size1", "size2"))
        metrics = {f"partner_{unit}": F.sum(partner_size[unit]) for unit in _SIZE_UNITS}
        metrics["start_rows"] = F.sum(F.least("size1", "size2")["rows"])
        return cls(
            store(_build_routes(oriented, setting_cols), **metrics), setting_cols
        )

    @classmethod
    def from_either_atom(cls, bodies: DataFrame) -> BodyJoin:
        """Plan both routes of each body, to find the derivations that use given facts."""
        setting_cols = _get_setting_columns(bodies)
        bidirectional = bodies.withColumn("backwards", F.explode(F.lit([False, True])))
        return cls(
            store(
                _build_routes(bidirectional, setting_cols),
                widest_slot=F.max("slot_width"),
            ),
            setting_cols,
        )

    @property
    def broadcasts_partners(self) -> bool:
        """Whether the partner side of a :meth:`from_smaller_atom` plan can be broadcast."""
        return self._with_partner_size(self.routes.df).is_small

    def sized_by(self, crowded: DataFrame) -> BodyJoin:
        """Return a copy with join key sizes computed from the high-degree entities in ``crowded``.

        This saves :meth:`meet` a second scan of both sides to detect and count skewed keys.
        """
        starts = self.routes.df.select(
            "slot", *POSITION_KEY, F.lit(True).alias("is_start")
        )
        partners = self.routes.df.where("leads_slot")
        partners = partners.select("slot", "partner_pred", "partner_side", F.lit(False))
        slot_degrees = balanced_join(
            crowded, self.routes.derive(starts.union(partners), 2), POSITION_KEY
        )
        sizes = slot_degrees.groupBy(F.col("entity").alias("via"), "slot").agg(
            F.expr("sum(if(is_start, degree, 0)) AS n_left"),
            F.expr("sum(if(is_start, 0, degree)) AS n_right"),
        )
        return replace(self, key_sizes=sizes)

    def starts(self, facts: DataFrame) -> DataFrame:
        """Return ``body_id, backwards, slot, via, near`` for each fact and route starting at it."""
        routes = self.routes.select(
            "body_id", "backwards", "slot", "pred", "side", *self.settings
        )
        return _orient_facts(facts, routes, "near")

    def partners(self, facts: DataFrame) -> DataFrame:
        """Return ``slot, via, far`` for each fact that matches the partner atom of a route."""
        positions = self.routes.where("leads_slot").select(
            "slot",
            F.col("partner_pred").alias("pred"),
            F.col("partner_side").alias("side"),
            *self.settings,
        )
        return _orient_facts(facts, positions, "far")

    def meet(
        self,
        starts: DataFrame,
        partners: DataFrame,
        also_on: Sequence[str] = (),
        max_group_size: int | None = None,
    ) -> DataFrame:
        """Join the two sides into derivations: ``body_id, subj, obj, via`` plus their other columns.

        To handle skew, derivations through a high-degree entity are distributed across all tasks,
        in groups of at most roughly ``max_group_size`` facts per atom. If the atom sizes are known,
        the number of tasks scales with them.
        """
        if "partner_bytes" in self.routes.metrics:
            partners = self._with_partner_size(partners)
        join_key = [*_JOIN_KEY, *also_on]
        colocation_key = ["via", *also_on]
        n_rows = sum(
            self.routes.metrics.get(metric) or 0
            for metric in ("start_rows", "partner_rows")
        )
        n_tasks = n_rows // _ROWS_PER_TASK
        sizes = None if also_on else self.key_sizes
        pairs = pairing_join(
            starts, partners, join_key, max_group_size, n_tasks, colocation_key, sizes
        )
        return _to_derivations(pairs)

    def spread_from(self, seeds: Table, facts: DataFrame) -> DataFrame:
        """Return the derivations that join a seed to a fact, on a :meth:`from_either_atom` plan.

        Small seed tables are broadcast, so only the matching facts are shuffled.
        """
        # Each position has as many outgoing routes as incoming ones, and a fact has two positions.
        max_fanout = 2 * (self.routes.metrics["widest_slot"] or 0)
        starts = seeds.derive(self.starts(seeds.df), max_fanout)
        if seeds.is_small and not starts.is_small:
            starts = store(starts.df)
        partners = prefilter_by_keys(self.partners(facts), starts, _JOIN_KEY)
        return _to_derivations(pairing_join(partners, starts, _JOIN_KEY))

    def reached_from(self, seeds: DataFrame, facts: DataFrame) -> DataFrame:
        """Return the ``far`` entity of each fact matching a seed, without enumerating derivations."""
        seed_keys = store(self.starts(seeds).select(*_JOIN_KEY).distinct())
        matched = balanced_join(self.partners(facts), seed_keys, _JOIN_KEY, "left_semi")
        return matched.select("far")

    def _with_partner_size(self, df: DataFrame) -> Table:
        return Table(
            df, *[self.routes.metrics[f"partner_{unit}"] or 0 for unit in _SIZE_UNITS]
        )


def _get_setting_columns(bodies: DataFrame) -> list[str]:
    return bodies.drop("body_id", *BODY_COLUMNS).columns


def _build_routes(bodies: DataFrame, setting_cols: list[str]) -> DataFrame:
    def select_by_direction(forward: Column, backward: Column) -> Column:
        return F.when(F.col("backwards"), backward).otherwise(forward)

    positions = {
        "pred": select_by_direction(F.col("body1"), F.col("body2")),
        "side": select_by_direction(get_join_side(1), get_join_side(2)),
        "partner_pred": select_by_direction(F.col("body2"), F.col("body1")),
        "partner_side": select_by_direction(get_join_side(2), get_join_side(1)),
    }
    slot_key = ["partner_pred", "partner_side", *setting_cols]
    slot_window = Window.partitionBy(*slot_key)
    return (
        bodies.where(has_two_atoms())
        .withColumns(positions)
        .repartition(*slot_key)
        .withColumn("route", F.monotonically_increasing_id())
        .withColumn("slot", F.min("route").over(slot_window))
        .withColumn("slot_width", F.count("*").over(slot_window))
        .withColumn("leads_slot", F.col("route") == F.col("slot"))
    )


def _to_derivations(joined: DataFrame) -> DataFrame:
    endpoint_cols = ends("near", "far", swap="backwards")
    return joined.select("*", *endpoint_cols).drop("slot", "near", "far")


def _orient_facts(facts: DataFrame, positions: Table, endpoint_col: str) -> DataFrame:
    oriented = balanced_join(facts, positions, "pred").withColumns(
        entity_columns_by_side("via", endpoint_col)
    )
    return oriented.drop("pred", "side", "subj", "obj")
