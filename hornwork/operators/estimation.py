"""Estimate a rule's prediction count from a uniform sample of its predictions.

A pair is sampled if the hashes of its endpoints sum to a multiple of ``n_buckets``. This keeps each
distinct pair with probability ``1 / n_buckets``, regardless of how many derivations it has (based on
Amossen, Campagna and Pagh, "Better Size Estimation for Sparse Matrix Products", 2010). The bucket
is part of the join key, so pairs outside the sample are never generated.

The sample depends on how entities are represented. For reproducible estimates, pass names or ids
derived deterministically from the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ, ends, has_two_atoms, get_join_side
from hornwork.operators.body_join import BodyJoin, compute_predicate_sizes
from hornwork.operators.codes import compact_facts
from hornwork.operators.derivation import BODY_PAIR_KEY
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.profiling import degrees, find_hubs
from hornwork.operators.proving import prove_goals
from hornwork.operators.pruning import (
    compute_join_costs,
    flag_pruned_rules,
    join_body_atoms,
)
from hornwork.operators.rules import BODY_COLUMNS, HEAD_PREDICATE, RULE_COLUMNS, RuleSet
from hornwork.operators.tallying import BitmapCounter
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table, materialize, store
from hornwork.settings import MAX_DEGREE

# At this sample size, the standard error is 2 to 3% for a count and at most 0.016 for a proportion.
SAMPLE_SIZE = 2000
# Oversample when duplicate derivations of a pair can make the sample smaller than planned.
_OVERSAMPLING_FACTOR = 3
# The pilot sample includes every hub entity and one in this many of the other entities.
_PILOT_STEP = 16
# Cap on the derivations extrapolated per pilot entity, so an outlier does not inflate the total.
_TYPICAL_DERIVATIONS = 4


def approx_rule_scores(
    facts: DataFrame,
    rules: DataFrame,
    max_degree: int = MAX_DEGREE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``rule_id, est_predictions, est_confidence`` for unpruned rules that make predictions.

    Rules with few predictions are counted exactly.
    """
    spark = facts.sparkSession
    rules, pred_sizes, pilot_estimates = run_concurrently(
        spark,
        lambda: materialize(rules),
        lambda: materialize(compute_predicate_sizes(facts)),
        lambda: materialize(_compute_pilot_estimates(facts, max_degree)),
    )
    n_pairs = F.when(has_two_atoms(), F.col("min_pairs")).otherwise(F.col("size.rows"))
    unpruned_rules = RuleSet.of(
        rules.join(pred_sizes.withColumnRenamed("pred", "body1"), "body1")
        .join(pilot_estimates, BODY_COLUMNS, "left")
        .where("pruned IS NOT TRUE")
        .select(*RULE_COLUMNS, _choose_bucket_count(n_pairs, sample_size))
    )
    sampling_plan = unpruned_rules.table.where("rule_id = body_id").select(
        "body_id", *BODY_COLUMNS, "n_buckets"
    )
    counter, sampled_pairs = run_concurrently(
        spark,
        lambda: BitmapCounter(unpruned_rules),
        lambda: _sample_derivations(facts, sampling_plan, pred_sizes),
    )
    # Samples are nested, so a head's largest sample (fewest buckets) contains all its smaller ones.
    min_buckets = unpruned_rules.df.groupBy(F.col("head").alias("pred")).agg(
        F.min("n_buckets")
    )
    head_facts = _sample_facts(
        facts, unpruned_rules.table.derive(min_buckets.toDF("pred", "n_buckets"))
    )
    sample_counts = counter.count_hits(
        sampled_pairs, support=head_facts.select(*TRIPLE_COLUMNS)
    )
    return balanced_join(
        sample_counts, unpruned_rules.select("rule_id", "n_buckets"), "rule_id"
    ).selectExpr(
        "rule_id",
        "n_predictions * n_buckets AS est_predictions",
        "support / n_predictions AS est_confidence",
    )


def estimate_pruned_rules(
    facts: DataFrame,
    rules: DataFrame,
    max_degree: int = MAX_DEGREE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Estimate predictions and confidence for pruned rules; ``support`` and ``n_derivations`` are exact.

    Support is computed by proving each head fact, which avoids the rule's full join.
    """
    # Only sampling depends on entity names, so the other steps use the compact encoding.
    encoded_facts = compact_facts(facts)
    hubs = materialize(find_hubs(encoded_facts, max_degree))
    pruned_rules = RuleSet.of(
        flag_pruned_rules(rules, hubs).where("pruned").select(*RULE_COLUMNS)
    )

    def count_support() -> DataFrame:
        proofs = prove_goals(
            pruned_rules.relevant(encoded_facts, HEAD_PREDICATE),
            encoded_facts,
            pruned_rules,
        )
        return materialize(proofs.groupBy("rule_id").agg(F.count("*").alias("support")))

    def estimate_sizes() -> DataFrame:
        costs = compute_join_costs(encoded_facts, pruned_rules).select(
            "rule_id", "body_id", *BODY_COLUMNS, "n_derivations"
        )
        costs = materialize(costs)
        bodies = costs.drop("rule_id").distinct()
        return costs.join(_estimate_pair_counts(facts, bodies, sample_size), "body_id")

    support_counts, size_estimates = run_concurrently(
        facts.sparkSession, count_support, estimate_sizes
    )
    clamped_estimate = F.least(
        F.greatest("est_predictions", "support", F.lit(1)), "n_derivations"
    )
    return (
        size_estimates.join(support_counts, "rule_id", "left")
        .fillna(0, "support")
        .select(
            "rule_id",
            "support",
            "n_derivations",
            clamped_estimate.alias("est_predictions"),
        )
        .withColumn("est_confidence", F.col("support") / F.col("est_predictions"))
    )


def _compute_pilot_estimates(facts: DataFrame, max_degree: int) -> DataFrame:
    """Return a ``pruned`` flag and a low estimate of the pair count for two-atom bodies.

    Bodies missing from the result are not pruned and have few pairs.
    """
    entity_degrees = degrees(facts)
    is_hub = F.max("degree").over(Window.partitionBy("entity")) > max_degree
    pilot_sample = entity_degrees.withColumn("is_hub", is_hub).where(
        F.col("is_hub") | (F.xxhash64("entity", F.lit("pilot")) % _PILOT_STEP == 0)
    )
    n_paths = F.col("degree1").cast("double") * F.col("degree2")
    extrapolated_paths = F.when(F.col("is_hub1"), 0).otherwise(
        F.least(n_paths, F.lit(_TYPICAL_DERIVATIONS))
    )
    bodies = (
        join_body_atoms(pilot_sample)
        .groupBy(*BODY_COLUMNS)
        .agg(
            (F.max(F.least("degree1", "degree2")) > max_degree).alias("pruned"),
            F.sum(n_paths + (_PILOT_STEP - 1) * extrapolated_paths).alias(
                "n_derivations"
            ),
            F.max(n_paths).alias("at_one_entity"),
        )
    )
    max_degrees = entity_degrees.groupBy("pred").agg(
        *[
            F.max(F.when(F.col("side") == side, F.col("degree"))).alias(side)
            for side in (SUBJ, OBJ)
        ]
    )
    for atom in (1, 2):
        max_endpoint_degree = F.when(get_join_side(atom) == SUBJ, F.col(OBJ)).otherwise(
            F.col(SUBJ)
        )
        bodies = bodies.join(
            max_degrees.withColumnRenamed("pred", f"body{atom}"), f"body{atom}"
        )
        bodies = bodies.withColumn(f"widest{atom}", max_endpoint_degree).drop(SUBJ, OBJ)
    # A pair's derivation count cannot exceed the degree of either endpoint.
    pairs_lower_bound = F.col("n_derivations") / F.least("widest1", "widest2")
    min_pairs = F.greatest(pairs_lower_bound, "at_one_entity")
    return bodies.select(*BODY_COLUMNS, "pruned", min_pairs.alias("min_pairs"))


def _choose_bucket_count(n_pairs: Column, sample_size: int) -> Column:
    """Return the largest power-of-three bucket count that still yields a full sample.

    Powers of three give nested samples, let bodies share their partner facts, and avoid bias for
    pairs whose subject and object are equal.
    """
    max_buckets = F.greatest(n_pairs / sample_size, F.lit(1))
    return (
        F.rint(F.pow(3, F.floor(F.log(3.0, max_buckets))))
        .cast("long")
        .alias("n_buckets")
    )


def _estimate_pair_counts(
    facts: DataFrame, bodies: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``body_id, est_predictions`` for ``bodies``, which must include ``n_derivations``.

    The first attempt uses ``n_derivations`` as the pair count. A body whose sample is too small is
    retried with fewer buckets, down to a single bucket, which keeps every pair.
    """
    target_size = sample_size * _OVERSAMPLING_FACTOR
    pred_sizes = materialize(compute_predicate_sizes(facts))
    max_pairs = F.coalesce("n_derivations", F.lit(2**63 - 1))
    sampling_plan = store(
        bodies.select(
            "body_id", *BODY_COLUMNS, _choose_bucket_count(max_pairs, target_size)
        )
    )
    is_complete = (F.col("n_sampled") >= sample_size) | (F.col("n_buckets") == 1)
    estimate = F.col("n_sampled") * F.col("n_buckets")
    estimates = None
    while True:
        sample = _sample_derivations(facts, sampling_plan, pred_sizes).distinct()
        counts = sample.groupBy("body_id").agg(F.count("*").alias("n_sampled"))
        attempt = sampling_plan.df.join(counts, "body_id", "left").fillna(
            0, "n_sampled"
        )
        attempt = store(attempt, n_open=F.count_if(~is_complete))

        completed = attempt.df.where(is_complete).select(
            "body_id", estimate.alias("est_predictions")
        )
        estimates = completed if estimates is None else estimates.union(completed)
        if not attempt.metrics["n_open"]:
            return estimates
        next_bucket_count = _choose_bucket_count(
            estimate + F.col("n_buckets"), target_size + 1
        )
        sampling_plan = attempt.where(~is_complete).select(
            "body_id", *BODY_COLUMNS, next_bucket_count
        )


def _sample_derivations(
    facts: DataFrame, sampling_plan: Table, pred_sizes: DataFrame
) -> DataFrame:
    """Return the derivations of each body's sampled pairs, using its ``n_buckets``."""
    join = BodyJoin.from_smaller_atom(sampling_plan.df, pred_sizes)
    starts = join.starts(facts).withColumn("bucket", _bucket("near")).drop("n_buckets")
    partners = (
        join.partners(facts)
        .withColumn("bucket", _complementary_bucket("far"))
        .drop("n_buckets")
    )
    one_atom_plan = sampling_plan.where(~has_two_atoms())
    one_atom_plan = one_atom_plan.select(
        "body_id", "rule_type", F.col("body1").alias("pred"), "n_buckets"
    )
    one_atom_df = _sample_facts(facts, one_atom_plan).select(
        "body_id", *ends(SUBJ, OBJ, swap="rule_type = 2")
    )
    return (
        join.meet(starts, partners, also_on=["bucket"])
        .select(*BODY_PAIR_KEY)
        .union(one_atom_df)
    )


def _sample_facts(facts: DataFrame, sampling_plan: Table) -> DataFrame:
    """Join facts to the plan's ``pred, n_buckets`` rows, keeping the facts in each row's sample."""
    return balanced_join(facts, sampling_plan, "pred").where(
        _bucket(SUBJ) == _complementary_bucket(OBJ)
    )


def _bucket(entity_col: str) -> Column:
    return F.pmod(F.xxhash64(entity_col), F.col("n_buckets"))


def _complementary_bucket(entity_col: str) -> Column:
    return F.pmod(-_bucket(entity_col), F.col("n_buckets"))
