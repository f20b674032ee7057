"""Queries that score candidate rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.shapes import RULE_TYPES
from hornwork.jobs import mining, splitting
from hornwork.jobs.batches import mine_rules_batched
from hornwork.operators import estimation, scoring
from hornwork.operators.encoding import with_entity_hashes
from hornwork.operators.facts import drop_incomplete_triples
from hornwork.operators.rules import COUNT_COLUMNS, RULE_PREDICATES, with_confidence
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.queries.definitions import (
    CANDIDATE_CTE,
    FACT_DUMP_CTE,
    MINING_CTE,
    build_rule_application_ctes,
)
from hornwork.settings import MAX_DEGREE, MIN_CONFIDENCE, MIN_SUPPORT
from hornwork.sources.dataset import Dataset
from hornwork.sources.parquet import write_partitioned

_DUMP_MINING_CTE = f"{FACT_DUMP_CTE}, {CANDIDATE_CTE}, {build_rule_application_ctes('candidate', 'dumped', prune=True)}"


def mine_rules_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the file-based mining job on the fact dump and read back the scored rules."""
    inputs = Dataset(spark, data_dir).export_input_files()
    output = output or scratch_path(spark)
    run_files = mining.mine_files(
        spark, inputs.facts, inputs.schema, inputs.rules, output, f"{output}/mining.log"
    )
    return run_files.scored_rules()


RULE_FILES_SQL = f"""
WITH {_DUMP_MINING_CTE}
SELECT rule_type, head, body1, body2, support, confidence::FLOAT AS confidence
FROM candidate JOIN stats USING (rule_id)"""


def mine_files_in_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, n_parts: int = 3
) -> DataFrame:
    """Run the file-based job in batches per rule type and return an audit row per candidate."""
    inputs = Dataset(spark, data_dir).export_input_files()
    output = output or scratch_path(spark)
    paths = inputs.facts, inputs.schema, inputs.rules, output, f"{output}/mining.log"
    run_files = mining.mine_files(spark, *paths, n_parts=n_parts)
    scored = run_files.batches().join(
        run_files.stats().select("rule_id", *COUNT_COLUMNS), "rule_id", "left"
    )
    audit = run_files.candidates().join(
        scored.fillna(0, COUNT_COLUMNS), "rule_id", "left"
    )
    return audit.selectExpr(
        "rule_id",
        "rule_type",
        "batch IS NULL AS pruned",
        "batch",
        "n_predictions",
        "support",
    )


CANDIDATE_AUDIT_SQL = f"""
WITH {_DUMP_MINING_CTE},
batched AS (
    SELECT rule_id, coalesce(n_predictions, 0) AS n_predictions, coalesce(support, 0) AS support,
           (row_number() OVER (PARTITION BY rule_type ORDER BY q.pred_id, r.pred_id, rule_id) - 1)
               // (count(*) OVER (PARTITION BY rule_type) // 3 + 1) + 1 AS batch
    FROM kept LEFT JOIN stats USING (rule_id)
    JOIN listed q ON q.pred = body1 LEFT JOIN listed r ON r.pred = body2)
SELECT rule_id, rule_type, batch IS NULL AS pruned, batch::INT AS batch, n_predictions, support
FROM candidate LEFT JOIN batched USING (rule_id)"""


def resume_mining_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine rule types 1 to 3 on the fact dump, then resume using only the output directory."""
    inputs = Dataset(spark, data_dir).export_input_files()
    output = output or scratch_path(spark)
    mining.mine_files(
        spark, inputs.facts, inputs.schema, inputs.rules, output, stop_after_type=3
    )
    stats = mining.resume_mining(spark, output).stats()
    id_columns = [
        F.col(name).cast("int").alias(f"{name}_id") for name in RULE_PREDICATES
    ]
    return stats.select("rule_id", *id_columns, *COUNT_COLUMNS, "attempt")


RESUMED_STATS_SQL = f"""
WITH {_DUMP_MINING_CTE}
SELECT rule_id, h.pred_id AS head_id, q.pred_id AS body1_id, r.pred_id AS body2_id, support,
       n_predictions, if(rule_type <= 3, 1, 2) AS attempt
FROM candidate JOIN stats USING (rule_id)
JOIN listed h ON h.pred = head JOIN listed q ON q.pred = body1
LEFT JOIN listed r ON r.pred = body2"""


def infer_from_mining_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine the fact dump, then infer facts from the run's output files.

    Only rules that meet the support and confidence thresholds are applied.
    """
    output = output or scratch_path(spark)
    mine_rules_from_files(spark, data_dir, output)
    return mining.infer_from_run(spark, output, MIN_SUPPORT, MIN_CONFIDENCE)


INFERRED_FROM_DUMP_SQL = f"""
WITH {_DUMP_MINING_CTE}
SELECT pred, subj, obj, confidence, rule_id
FROM prediction JOIN stats USING (rule_id) WHERE support >= 10 AND confidence >= 0.7
QUALIFY row_number() OVER (PARTITION BY pred, subj, obj ORDER BY confidence DESC, rule_id) = 1"""


def score_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_degree: int = MAX_DEGREE,
    rule_types: Sequence[int] = RULE_TYPES,
) -> DataFrame:
    """Score candidates against the knowledge base and write statistics partitioned by rule type."""
    dataset = Dataset(spark, data_dir)
    candidates = dataset.candidates().where(F.col("rule_type").isin(*rule_types))
    scored = with_confidence(
        scoring.mine_rules(dataset.numbered_facts, candidates, max_degree)
    )
    return write_partitioned(scored, "rule_type", output or scratch_path(spark))


def mine_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode entities and predicates, score the candidates and decode the results."""
    dataset = Dataset(spark, data_dir)
    return mining.mine_tables(
        drop_incomplete_triples(dataset.table("facts")),
        dataset.schema(),
        dataset.candidates(),
    )


RULE_SCORES_SQL = (
    f"WITH {MINING_CTE} SELECT * FROM candidate JOIN stats USING (rule_id)"
)


def score_rules_in_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Score candidates in checkpointed batches, stopping after the second and then resuming."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark)
    mine_rules_batched(
        dataset.numbered_facts, dataset.candidates(), output, n_batches, stop_after=2
    )
    stats = mine_rules_batched(
        dataset.numbered_facts, dataset.candidates(), output, n_batches
    )
    return stats.select("rule_id", *COUNT_COLUMNS, "batch")


BATCHED_SCORES_SQL = f"""
WITH {MINING_CTE},
batched AS (
    SELECT rule_id, count(*) OVER () AS n_rules,
           row_number() OVER (ORDER BY rule_type, body1, body2, rule_id) - 1 AS place_no
    FROM kept)
SELECT rule_id, support, n_predictions, (place_no * 4 // n_rules + 1)::INT AS batch
FROM batched JOIN stats USING (rule_id)"""


def split_mining_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the candidates and their facts in groups of at most a quarter of all facts."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark)
    grouped = splitting.split_mining_input(dataset.facts, dataset.candidates(), output)
    return grouped.select("rule_id", "rule_facts", "group_no", "group_facts")


def path_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates by counting derivations instead of distinct predictions."""
    dataset = Dataset(spark, data_dir)
    rules = scoring.get_unpruned_rules(dataset.numbered_facts, dataset.candidates())
    stats = scoring.path_weighted_stats(dataset.numbered_facts, rules)
    scored = with_confidence(stats.select("rule_id", *COUNT_COLUMNS))
    return scored.toDF("rule_id", "path_support", "n_paths", "path_confidence")


PATH_SCORES_SQL = f"""
WITH {MINING_CTE}
SELECT rule_id, sum(if(known, n_derivations, 0))::BIGINT AS path_support,
       sum(n_derivations)::BIGINT AS n_paths, path_support / n_paths AS path_confidence
FROM prediction GROUP BY rule_id"""


def partial_completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates under the partial completeness assumption (PCA).

    An unknown prediction is a counterexample only if its subject already has a
    fact for the head predicate.
    """
    dataset = Dataset(spark, data_dir)
    rules = scoring.get_unpruned_rules(dataset.numbered_facts, dataset.candidates())
    scores = scoring.partial_completeness_scores(dataset.numbered_facts, rules)
    return scores.select(
        "rule_id", *COUNT_COLUMNS, "n_judged", "judged_confidence", "head_coverage"
    )


PARTIAL_COMPLETENESS_SQL = f"""
WITH {MINING_CTE},
judged AS (
    SELECT rule_id, p.pred, count(degree) AS n_judged
    FROM prediction p LEFT JOIN place ON place.pred = p.pred AND side = 'subj' AND entity = subj
    GROUP BY ALL),
sizes AS (SELECT pred, count(*) AS n_facts FROM fact GROUP BY pred)
SELECT rule_id, support, n_predictions, n_judged,
       support / nullif(n_judged, 0) AS judged_confidence, support / n_facts AS head_coverage
FROM stats JOIN judged USING (rule_id) LEFT JOIN sizes USING (pred)"""


def score_rules_around_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pruned candidates, excluding only the hubs that caused them to be pruned."""
    dataset = Dataset(spark, data_dir)
    stats = scoring.score_excluding_hubs(dataset.numbered_facts, dataset.candidates())
    return with_confidence(stats.select("rule_id", "n_skipped", *COUNT_COLUMNS))


SCORES_EXCLUDING_HUBS_SQL = f"""
WITH {MINING_CTE},
skipped AS (SELECT rule_id, count(*) AS n_skipped FROM shared_hub GROUP BY rule_id),
detour AS MATERIALIZED (
    SELECT * FROM opening SEMI JOIN skipped USING (rule_id)
    ANTI JOIN shared_hub USING (rule_id, via)),
reached AS (
    SELECT DISTINCT rule_id, head AS pred, d.other AS subj, e.other AS obj
    FROM detour d JOIN edge e ON e.pred = body2 AND side = side2 AND entity = via)
SELECT rule_id, n_skipped, count(f.pred) AS support, count(r.pred) AS n_predictions,
       support / nullif(n_predictions, 0) AS confidence
FROM skipped LEFT JOIN reached r USING (rule_id) LEFT JOIN fact f USING (pred, subj, obj)
GROUP BY rule_id, n_skipped"""


def top_rules_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates per head by confidence, among those with minimum support."""
    dataset = Dataset(spark, data_dir)
    stats = scoring.mine_rules(
        dataset.numbered_facts, scoring.drop_redundant_rules(dataset.candidates())
    )
    top_rules = scoring.top_rules_per_head(stats)
    return top_rules.select("head", "rank", "rule_id", "support", "confidence")


TOP_RULES_SQL = f"""
WITH {MINING_CTE},
informative AS (
    SELECT head, min(rule_id) AS rule_id FROM candidate
    WHERE NOT (rule_type = 1 AND head = body1) GROUP BY rule_type, head, body1, body2)
SELECT head,
       (row_number() OVER (
           PARTITION BY head ORDER BY confidence DESC, support DESC, rule_id))::INT AS rank,
       rule_id, support, confidence
FROM informative JOIN stats USING (rule_id) WHERE support >= 10 QUALIFY rank <= 5"""


def approx_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's scores from a bounded sample of its predictions."""
    dataset = Dataset(spark, data_dir)
    facts = materialize(with_entity_hashes(dataset.table("facts")))
    return estimation.approx_rule_scores(facts, dataset.candidates())


def estimate_pruned_rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact support and estimated confidence for the pruned candidates."""
    dataset = Dataset(spark, data_dir)
    return estimation.estimate_pruned_rules(dataset.facts, dataset.candidates())
