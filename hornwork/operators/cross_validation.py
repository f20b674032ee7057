"""K-fold cross-validation of rule mining and inference, holding out each fold of the facts in turn.

All folds share one join. Sets of folds are stored as bitmasks: a fact is ``visible`` (in the
training set) in every fold except its own, a derivation in the folds where both of its premises are
visible, and a prediction in the folds where any of its derivations is visible.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.operators.body_join import BodyJoin, compute_predicate_sizes
from hornwork.operators.codes import EntityCodes
from hornwork.operators.derivation import BODY_PAIR_KEY, one_atom_derivations
from hornwork.operators.facts import TRIPLE_COLUMNS, to_edges
from hornwork.operators.profiling import ENTITY_POSITION_KEY, skewed_entity_degrees
from hornwork.operators.pruning import join_body_atoms
from hornwork.operators.rules import (
    BODY_COLUMNS,
    COUNT_COLUMNS,
    HEAD_PREDICATE,
    Rules,
    RuleSet,
)
from hornwork.operators.scoring import filter_reliable_rules
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import Table, materialize, store
from hornwork.settings import MAX_DEGREE

MAX_FOLDS = 62


def assign_folds(facts: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin per predicate in subject and object order."""
    numbered = number_rows(facts, TRIPLE_COLUMNS, "number")
    offsets = store(numbered.groupBy("pred").agg(F.min("number").alias("first")))
    fold = ((F.col("number") - F.col("first")) % n_folds).cast("int")
    return lookup_values(numbered, offsets, first="pred").select(
        *TRIPLE_COLUMNS, fold.alias("fold")
    )


class CrossValidation:
    """Prunes and scores candidate rules once per fold, using the other folds as training facts."""

    def __init__(
        self,
        facts: DataFrame,
        rules: Rules,
        n_folds: int = 5,
        max_degree: int = MAX_DEGREE,
    ):
        if not 2 <= n_folds <= MAX_FOLDS:
            raise ValueError(f"There must be 2 to {MAX_FOLDS} folds, not {n_folds}")
        self._folds = list(range(n_folds))
        self._all_folds = F.lit(2**n_folds - 1).cast("long")
        visible_mask = self._all_folds - _fold_mask("fold")
        facts_with_folds, entity_codes, self._rules = run_concurrently(
            facts.sparkSession,
            lambda: assign_folds(facts, n_folds),
            lambda: EntityCodes.of(facts),
            lambda: RuleSet.of(rules),
        )
        # Only fold assignment depends on entity names, so later steps use encoded entities.
        self._facts = materialize(
            entity_codes.encode(facts_with_folds).withColumn("visible", visible_mask)
        )
        self._sizes, self._bodies = run_concurrently(
            facts.sparkSession,
            lambda: materialize(compute_predicate_sizes(self._facts)),
            lambda: store(self._unpruned_bodies(max_degree)),
        )

    def rule_scores(self) -> DataFrame:
        """Return each rule's counts for every held-out ``fold`` in which it makes a prediction."""
        # A pair linked by several head predicates joins to several rows but must be counted once.
        row_number = F.row_number().over(
            Window.partitionBy("subj", "obj").orderBy("pred")
        )
        head_facts = self._rules.relevant(self._facts, HEAD_PREDICATE).select(
            F.col("pred").alias("head"),
            "subj",
            "obj",
            F.col("fold").alias("hidden_in"),
            (row_number > 1).alias("is_repeat"),
        )
        pairs = (
            self._derivations(self._bodies)
            .groupBy(*BODY_PAIR_KEY)
            .agg(_union_fold_masks("visible"))
        )
        head_counts = materialize(
            self._in_each_fold(
                pairs.join(head_facts, ["subj", "obj"], "left").drop("subj", "obj")
            )
            .where("getbit(visible, fold) = 1")
            .groupBy("body_id", "head", "fold")
            .agg(
                _sum_counts_if("hidden_in != fold", "support"),
                _sum_counts_if("is_repeat IS NOT TRUE", "n_pairs"),
            )
        )
        totals = head_counts.groupBy("body_id", "fold").agg(
            F.sum("n_pairs").alias("n_predictions")
        )
        scored = self._rules.df.join(totals, "body_id")
        scored = scored.join(head_counts, ["body_id", "head", "fold"], "left").fillna(
            0, "support"
        )
        return scored.select(*self._rules.df.columns, "fold", *COUNT_COLUMNS)

    def recovery(self, min_support: int, min_confidence: float) -> DataFrame:
        """Evaluate one inference step per ``pred`` and ``fold``, using rules that meet both thresholds.

        ``n_hidden`` counts held-out facts, ``n_new`` counts predictions that are not training facts,
        and ``n_recovered`` counts their intersection. ``recall`` is ``n_recovered / n_hidden`` and
        ``hit_rate`` is ``n_recovered / n_new``.
        """
        accepted_rules = store(
            filter_reliable_rules(self.rule_scores(), min_support, min_confidence)
            .groupBy("body_id", F.col("head").alias("pred"))
            .agg(F.bit_or(_fold_mask("fold")).alias("accepted"))
        )
        bodies = store(
            balanced_join(self._bodies.df, accepted_rules, "body_id", "left_semi")
        )
        predictions = balanced_join(
            self._derivations(bodies), accepted_rules, "body_id"
        )
        triples = (
            predictions.selectExpr(*TRIPLE_COLUMNS, "visible & accepted AS predicted")
            .unionByName(self._facts, allowMissingColumns=True)
            .groupBy(*TRIPLE_COLUMNS)
            .agg(_union_fold_masks("predicted"), F.max("fold").alias("hidden_in"))
        )
        is_held_out = "hidden_in = fold"
        is_predicted = "getbit(predicted, fold) = 1"
        return (
            self._in_each_fold(triples.drop("subj", "obj"))
            .groupBy("pred", "fold")
            .agg(
                _sum_counts_if(is_held_out, "n_hidden"),
                _sum_counts_if(
                    f"{is_predicted} AND coalesce({is_held_out}, true)", "n_new"
                ),
                _sum_counts_if(f"{is_predicted} AND {is_held_out}", "n_recovered"),
                _sum_counts_if("hidden_in IS NOT NULL", "n_facts"),
            )
            .where("n_facts > 0")
            .drop("n_facts")
            .withColumn("recall", F.try_divide("n_recovered", "n_hidden"))
            .withColumn("hit_rate", F.try_divide("n_recovered", "n_new"))
        )

    def _unpruned_bodies(self, max_degree: int) -> DataFrame:
        """Return the unpruned bodies with a ``folds`` bitmask of the folds each evaluation covers.

        A body whose atoms share a hub in the full dataset would blow up the shared join. It instead
        gets one row per fold with no shared hub, and each row joins only that fold's training facts.
        """
        hub_bit_exprs = (
            f"if(count_if(fold != {n}) > {max_degree}, {2**n}L, 0L)"
            for n in self._folds
        )
        hub_mask = F.expr(" | ".join(hub_bit_exprs))
        grouped_edges = to_edges(self._facts).groupBy(*ENTITY_POSITION_KEY)
        hubs = grouped_edges.agg(
            F.count("*").alias("degree"), hub_mask.alias("crowded")
        )
        hubs = materialize(hubs.where(F.col("degree") > max_degree))
        hub_bodies = (
            join_body_atoms(hubs)
            .groupBy(*BODY_COLUMNS)
            .agg(F.expr("bit_or(crowded1 & crowded2) AS pruned"))
        )
        single_fold_masks = F.lit([2**fold for fold in self._folds])
        unpruned_masks = F.filter(
            single_fold_masks, lambda mask: F.col("pruned").bitwiseAND(mask) == 0
        )
        fold_masks = F.when(
            F.col("pruned").isNull(), F.array(self._all_folds)
        ).otherwise(unpruned_masks)
        flagged_bodies = self._rules.bodies().df.join(hub_bodies, BODY_COLUMNS, "left")
        return flagged_bodies.select(
            "body_id", *BODY_COLUMNS, F.explode(fold_masks).alias("folds")
        )

    def _derivations(self, bodies: Table) -> DataFrame:
        """Return ``body_id, subj, obj, visible`` for each derivation."""
        facts = self._facts.drop("fold")
        is_visible = "visible & folds != 0"
        join = BodyJoin.from_smaller_atom(bodies.df, self._sizes)
        if not join.broadcasts_partners:
            join = join.sized_by(self._crowded)
        partners = join.partners(facts).where(is_visible)
        partners = partners.selectExpr(
            "slot", "via", "far", "visible AS partner_visible"
        )
        joined = join.meet(join.starts(facts).where(is_visible), partners)
        two_atom_df = joined.selectExpr(
            *BODY_PAIR_KEY, "visible & partner_visible & folds AS visible"
        )
        return (
            one_atom_derivations(facts, bodies)
            .select(*BODY_PAIR_KEY, "visible")
            .union(two_atom_df)
        )

    @cached_property
    def _crowded(self) -> DataFrame:
        """Degrees used to split skewed join keys. The full dataset is an upper bound for every fold."""
        return materialize(skewed_entity_degrees(self._facts))

    def _in_each_fold(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows with their ``count``, replicated for every ``fold``."""
        return (
            df.groupBy(*df.columns)
            .count()
            .withColumn("fold", F.explode(F.lit(self._folds)))
        )


def _fold_mask(fold_col: str) -> Column:
    return F.expr(f"shiftleft(1L, {fold_col})")


def _union_fold_masks(mask_col: str) -> Column:
    return F.bit_or(mask_col).alias(mask_col)


def _sum_counts_if(condition: str, output_col: str) -> Column:
    return F.expr(f"sum(if({condition}, `count`, 0))").alias(output_col)
