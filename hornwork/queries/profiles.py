"""Queries that profile the graph, estimate join costs and prune candidate rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.operators import profiling, pruning, sketches
from hornwork.operators.facts import drop_incomplete_triples, dedup_facts
from hornwork.operators.rules import filter_applicable_rules
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.queries.definitions import CANDIDATE_CTE, FACT_CTE, MINING_CTE, profile
from hornwork.settings import MAX_DEGREE
from hornwork.sources.dataset import Dataset
from hornwork.sources.parquet import load_profile, save_profile

HUB_LIMITS = (10, 50, 100, 500, 1000)


def profile_hubs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_degree: int = MAX_DEGREE,
) -> DataFrame:
    """Write the subject hubs, object hubs and distinct predicates, and return the hubs."""
    triples = drop_incomplete_triples(Dataset(spark, data_dir).table("facts"))
    output = output or scratch_path(spark)
    hubs = profiling.find_hubs(triples.distinct(), max_degree)
    save_profile(hubs, profiling.distinct_predicates(triples), output)
    return load_profile(spark, output)[0]


HUBS_SQL = f"WITH {FACT_CTE}, {profile()} SELECT * FROM place WHERE degree > 100"


def subject_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects whose degree for a predicate exceeds the hub limit."""
    return profiling.subject_hubs(_facts(spark, data_dir))


SUBJECT_HUBS_SQL = f"{HUBS_SQL} AND side = 'subj'"


def object_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects whose degree for a predicate exceeds the hub limit."""
    return profiling.object_hubs(_facts(spark, data_dir))


OBJECT_HUBS_SQL = f"{HUBS_SQL} AND side = 'obj'"


def distinct_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct predicates that have at least one fact."""
    return profiling.distinct_predicates(
        drop_incomplete_triples(Dataset(spark, data_dir).table("facts"))
    )


USED_PREDICATES_SQL = f"WITH {FACT_CTE} SELECT DISTINCT pred FROM fact"


def predicate_functionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's counts, maximum degrees, functionality and inverse functionality."""
    return profiling.predicate_functionality(_facts(spark, data_dir))


PREDICATE_FUNCTIONALITY_SQL = f"""
WITH {FACT_CTE},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY pred, subj) AS subj_degree,
              count(*) OVER (PARTITION BY pred, obj) AS obj_degree
    FROM fact)
SELECT pred, count(*) AS n_facts, count(DISTINCT subj) AS n_subjects,
       count(DISTINCT obj) AS n_objects, max(subj_degree) AS max_subj_degree,
       max(obj_degree) AS max_obj_degree, count(*) FILTER (subj = obj) AS n_loops,
       n_subjects / n_facts AS functionality, n_objects / n_facts AS inverse_functionality
FROM sized GROUP BY pred"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution per predicate and side, to assess skew before mining."""
    return profiling.degree_histogram(_facts(spark, data_dir))


DEGREE_HISTOGRAM_SQL = f"""
WITH {FACT_CTE}, {profile()}
SELECT pred, side, (2 ** floor(log2(degree)))::BIGINT AS bucket, count(*) AS n_entities,
       sum(degree)::BIGINT AS n_facts
FROM place GROUP BY ALL"""


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter join keys in a single pass over the raw rows, before any cleaning."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).table("facts"))


def approx_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity counts and approximate degree percentiles per predicate and side."""
    return sketches.degree_percentiles(_facts(spark, data_dir))


def approx_argument_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the entity overlap between predicate argument positions to suggest joins."""
    return sketches.estimate_argument_overlap(Dataset(spark, data_dir).table("facts"))


def applicable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates whose body predicates all have facts."""
    candidates = Dataset(spark, data_dir).candidates()
    return filter_applicable_rules(candidates, distinct_predicates(spark, data_dir))


APPLICABLE_RULES_SQL = f"""
WITH {FACT_CTE}, {CANDIDATE_CTE}
SELECT * FROM candidate
WHERE body1 IN (SELECT pred FROM fact) AND (rule_type <= 2 OR body2 IN (SELECT pred FROM fact))"""


def prune_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidates whose joins are too large to score, and report the hubs responsible."""
    flagged = pruning.flag_pruned_rules(
        Dataset(spark, data_dir).candidates(), _hubs(spark, data_dir)
    )
    return flagged.select("rule_id", "pruned", "n_shared_hubs", "first_hub")


PRUNING_SQL = f"""
WITH {MINING_CTE}
SELECT rule_id, count(via) > 0 AS pruned, count(via) AS n_shared_hubs, min(via) AS first_hub
FROM candidate LEFT JOIN shared_hub USING (rule_id) GROUP BY rule_id"""


def prune_type3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type 3 candidates for which no entity is a subject hub of both atoms."""
    return _unpruned_rules_of_type(spark, data_dir, 3)


def prune_type4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type 4 candidates for which no object hub of body1 is a subject hub of body2."""
    return _unpruned_rules_of_type(spark, data_dir, 4)


def prune_type5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type 5 candidates for which no subject hub of body1 is an object hub of body2."""
    return _unpruned_rules_of_type(spark, data_dir, 5)


def prune_type6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type 6 candidates for which no entity is an object hub of both atoms."""
    return _unpruned_rules_of_type(spark, data_dir, 6)


UNPRUNED_TYPE3_SQL = f"WITH {MINING_CTE} SELECT * FROM kept WHERE rule_type = 3"
UNPRUNED_TYPE4_SQL = f"WITH {MINING_CTE} SELECT * FROM kept WHERE rule_type = 4"
UNPRUNED_TYPE5_SQL = f"WITH {MINING_CTE} SELECT * FROM kept WHERE rule_type = 5"
UNPRUNED_TYPE6_SQL = f"WITH {MINING_CTE} SELECT * FROM kept WHERE rule_type = 6"


def rule_join_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-atom candidate's exact join cardinality, even for joins too large to run."""
    costs = pruning.compute_join_costs(
        _facts(spark, data_dir), Dataset(spark, data_dir).candidates()
    )
    return costs.select(
        "rule_id", "n_join_entities", "n_derivations", "worst_entity", "needed_limit"
    )


_JOIN_COST_CTE = f"""{MINING_CTE},
cost AS (
    SELECT rule_id, rule_type, count(via) AS n_join_entities,
           coalesce(sum(degree1 * degree2), 0)::BIGINT AS n_derivations,
           first(via ORDER BY degree1 * degree2 DESC, via) AS worst_entity,
           coalesce(max(least(degree1, degree2)), 0) AS needed_limit
    FROM sided LEFT JOIN meeting USING (rule_id) GROUP BY ALL)"""

JOIN_COSTS_SQL = f"WITH {_JOIN_COST_CTE} SELECT * EXCLUDE (rule_type) FROM cost"


def hub_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hub limits by the number of candidates retained and their total join cost."""
    costs = pruning.compute_join_costs(
        _facts(spark, data_dir), Dataset(spark, data_dir).candidates()
    )
    return pruning.sweep_hub_limits(costs, HUB_LIMITS)


HUB_LIMIT_SWEEP_SQL = f"""
WITH {_JOIN_COST_CTE}
SELECT max_degree, rule_type, count(*) FILTER (needed_limit <= max_degree) AS n_kept,
       count(*) FILTER (needed_limit > max_degree) AS n_pruned,
       coalesce(sum(n_derivations) FILTER (needed_limit <= max_degree), 0)::BIGINT AS n_derivations
FROM unnest({list(HUB_LIMITS)}) limits(max_degree)
CROSS JOIN unnest([3, 4, 5, 6]) types(rule_type)
LEFT JOIN cost USING (rule_type) GROUP BY max_degree, rule_type"""


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated facts without materializing them, for single-pass jobs."""
    return dedup_facts(Dataset(spark, data_dir).table("facts"))


def _hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(profiling.find_hubs(_facts(spark, data_dir)))


def _unpruned_rules_of_type(
    spark: SparkSession, data_dir: str, rule_type: int
) -> DataFrame:
    candidates = (
        Dataset(spark, data_dir).candidates().where(F.col("rule_type") == rule_type)
    )
    return pruning.prune_rules(candidates, _hubs(spark, data_dir))
