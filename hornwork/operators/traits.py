"""Rule mining and entity similarity based on shared features.

A subject's *features* are the ``(pred, obj)`` pairs of its facts (``trait`` in column names).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.operators.profiling import object_hubs
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import Table, materialize, store
from hornwork.settings import MAX_DEGREE

_FEATURE_COLUMNS = ["pred", "obj"]
_FEATURE_RULE_COLUMNS = ["trait", "head_trait", "n_holders"]

# Checks a support value against the thresholds, using the row's ``n_holders`` as the body count.
_ThresholdCheck = Callable[[Column], Column]


def discover_rules_with_constants(
    facts: DataFrame,
    min_support: int = 20,
    min_confidence: float = 0.5,
    skew_threshold: int = MAX_DEGREE,
) -> DataFrame:
    """Return rules of the form ``body1(x, body_obj) => head(x, head_obj)`` with their counts.

    Subjects with more than ``skew_threshold`` frequent features are processed separately to limit
    skew, but are still counted in full.
    """

    def meets_thresholds(support: Column) -> Column:
        return (support >= min_support) & (
            support / F.col("n_holders") >= min_confidence
        )

    features = store(
        facts.groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("n_holders"))
        .where(F.col("n_holders") >= min_support)
        .withColumn("trait", F.monotonically_increasing_id())
    )
    subject_features = balanced_join(facts, features, _FEATURE_COLUMNS).select(
        "subj", "pred", "trait", "n_holders"
    )
    subject_features = materialize(subject_features)
    hot_subjects = store(
        subject_features.groupBy("subj").count().where(F.col("count") > skew_threshold)
    )
    if hot_subjects.n_rows:
        support_counts = _count_support_with_skew(
            subject_features, hot_subjects.select("subj"), meets_thresholds
        )
    else:
        support_counts = _count_support(
            subject_features, subject_features, meets_thresholds
        )

    feature_lookup = features.select("trait", F.struct(*_FEATURE_COLUMNS))
    accepted = support_counts.where(meets_thresholds(F.col("support")))
    return lookup_values(
        accepted, feature_lookup, conclusion="head_trait", condition="trait"
    ).select(
        F.col("conclusion.pred").alias("head"),
        F.col("conclusion.obj").alias("head_obj"),
        F.col("condition.pred").alias("body1"),
        F.col("condition.obj").alias("body_obj"),
        "support",
        F.col("n_holders").alias("n_predictions"),
    )


def _as_head_features(subject_features: DataFrame) -> DataFrame:
    return subject_features.toDF("subj", "head", "head_trait", "head_holders")


def _count_support(
    bodies: DataFrame, subject_features: DataFrame, meets_thresholds: _ThresholdCheck
) -> DataFrame:
    """Count subjects per body and head feature, skipping heads too rare to meet the thresholds."""
    return (
        balanced_join(bodies, _as_head_features(subject_features), "subj")
        .where(
            (F.col("pred") != F.col("head")) & meets_thresholds(F.col("head_holders"))
        )
        .groupBy(*_FEATURE_RULE_COLUMNS)
        .agg(F.count("*").alias("support"))
    )


def _count_support_with_skew(
    subject_features: DataFrame, hot_subjects: Table, meets_thresholds: _ThresholdCheck
) -> DataFrame:
    """Count support while avoiding a full self-join of the hot subjects' features.

    If a feature has too few hot subjects to meet the thresholds on their own, they are deferred:
    the other subjects generate candidate rules, and the hot subjects are looked up only for those
    candidates. Counts match :func:`_count_support` for every rule that meets the thresholds.
    """
    hot_rows = balanced_join(subject_features, hot_subjects, "subj", "left_semi")
    hot_counts = hot_rows.groupBy("trait", "n_holders").agg(
        F.count("*").alias("n_deferred")
    )
    deferrable = store(
        hot_counts.where(~meets_thresholds(F.col("n_deferred"))).drop("n_holders")
    )
    deferred = store(
        balanced_join(hot_rows, deferrable, "trait").select("trait", "subj")
    )

    non_deferred = balanced_join(
        subject_features, deferred, ["trait", "subj"], "left_anti"
    )
    partial_counts = materialize(
        _count_support(non_deferred, subject_features, meets_thresholds)
    )
    candidates = balanced_join(partial_counts, deferrable, "trait")
    candidates = candidates.where(
        meets_thresholds(F.col("support") + F.col("n_deferred"))
    )
    lookups = store(balanced_join(candidates, deferred, "trait"))
    matches = balanced_join(
        _as_head_features(subject_features), lookups, ["subj", "head_trait"]
    )
    counts = partial_counts.union(matches.select(*_FEATURE_RULE_COLUMNS, F.lit(1)))
    return counts.groupBy(*_FEATURE_RULE_COLUMNS).agg(F.sum("support").alias("support"))


def find_similar_entities(
    facts: DataFrame, min_shared: int = 3, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Return ``entity_a, entity_b, n_shared, jaccard`` for pairs with ``min_shared``+ shared features.

    Features of more than ``max_degree`` subjects are not discriminative and are ignored.
    Candidates are found by prefix filtering: the rarest feature a qualifying pair shares cannot be
    among either entity's ``min_shared - 1`` most common. Those common features, which would produce
    the most pairs, are left out of candidate generation and only looked up during verification.
    """
    hubs = store(
        object_hubs(facts, max_degree).select("pred", F.col("entity").alias("obj"))
    )
    subject_count = (
        F.count("*").over(Window.partitionBy(*_FEATURE_COLUMNS)).alias("n_holders")
    )
    subject_features = materialize(
        balanced_join(facts, hubs, _FEATURE_COLUMNS, "left_anti").select(
            "*", subject_count
        )
    )
    shared_features = subject_features.where(F.col("n_holders") > 1)

    profiles = store(_build_entity_profiles(subject_features, n_common=min_shared - 1))
    common_features = profiles.df.select("subj", F.inline("profile.common"))
    rare_features = shared_features.join(
        common_features, ["subj", *_FEATURE_COLUMNS], "left_anti"
    ).select("subj", *_FEATURE_COLUMNS)
    candidates = materialize(
        rare_features.toDF("entity_a", *_FEATURE_COLUMNS)
        .join(rare_features.toDF("entity_b", *_FEATURE_COLUMNS), _FEATURE_COLUMNS)
        .where(F.col("entity_a") < F.col("entity_b"))
        .groupBy("entity_a", "entity_b")
        .agg(F.count("*").alias("n_rare"))
    )
    return _verify_candidate_pairs(candidates, profiles, shared_features).where(
        F.col("n_shared") >= min_shared
    )


def _build_entity_profiles(subject_features: DataFrame, n_common: int) -> DataFrame:
    """Return the feature count and most common features of each subject with a shared feature."""
    is_shared = F.col("n_holders") > 1
    order = [F.desc("n_holders"), *_FEATURE_COLUMNS]
    common = first_rows(subject_features.where(is_shared), ["subj"], order, n_common)
    common = common.groupBy("subj").agg(
        F.collect_list(F.struct(*_FEATURE_COLUMNS)).alias("common")
    )
    return (
        subject_features.groupBy("subj")
        .agg(F.count("*").alias("size"), F.bool_or(is_shared).alias("shares"))
        .where("shares")
        .join(common, "subj", "left")
        .select("subj", F.struct("size", "common").alias("profile"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, profiles: Table, subject_features: DataFrame
) -> DataFrame:
    """Compute each pair's exact overlap by checking each entity's common features on the other."""
    is_from_a = F.array_contains("a.common", F.col("trait"))
    lookups = (
        lookup_values(candidates, profiles, a="entity_a", b="entity_b")
        .withColumn("trait", F.explode_outer(F.array_union("a.common", "b.common")))
        .select(
            *candidates.columns,
            (F.col("a.size") + F.col("b.size")).alias("total"),
            F.when(is_from_a, F.col("entity_b"))
            .otherwise(F.col("entity_a"))
            .alias("subj"),
            "trait.*",
        )
    )
    return (
        lookups.join(subject_features, ["subj", *_FEATURE_COLUMNS], "left")
        .groupBy("entity_a", "entity_b", "total")
        .agg((F.max("n_rare") + F.count("n_holders")).alias("n_shared"))
        .withColumn("jaccard", F.col("n_shared") / (F.col("total") - F.col("n_shared")))
        .drop("total")
    )
