"""Graph profiling: degrees, hubs and per-predicate statistics.

A *position* is a (predicate, side) pair. An entity's *degree* in a position is the number of that
predicate's facts that have the entity on that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ
from hornwork.operators.facts import to_edges
from hornwork.plans.joins import filter_hot_key_rows
from hornwork.plans.scratch import measure_table, store
from hornwork.plans.sieves import bloom_prefilter
from hornwork.settings import MAX_DEGREE

POSITION_KEY = ["pred", "side"]
ENTITY_POSITION_KEY = [*POSITION_KEY, "entity"]
# Average bucket size as a fraction of the hub limit, so few buckets without a hub exceed the limit.
_BUCKET_LOAD_FACTOR = 0.25


def degrees(facts: DataFrame) -> DataFrame:
    """Return ``pred, side, entity, degree`` for every entity in every position it occurs in."""
    return (
        to_edges(facts).groupBy(*ENTITY_POSITION_KEY).agg(F.count("*").alias("degree"))
    )


def skewed_entity_degrees(facts: DataFrame) -> DataFrame:
    """Return all :func:`degrees` of the entities with enough facts to skew a join."""
    hot_key_edges = filter_hot_key_rows(to_edges(facts), ["entity"])
    return hot_key_edges.groupBy(*ENTITY_POSITION_KEY).agg(F.count("*").alias("degree"))


def find_hubs(
    facts: DataFrame, max_degree: int = MAX_DEGREE, stored: bool = False
) -> DataFrame:
    """Return the subject and object degrees strictly greater than ``max_degree``.

    If ``stored`` is true, facts are scanned up to three times so that only likely hubs are shuffled.
    """
    edges = _prefilter_hub_edges(facts, max_degree) if stored else to_edges(facts)
    entity_degrees = edges.groupBy(*ENTITY_POSITION_KEY).agg(
        F.count("*").alias("degree")
    )
    return entity_degrees.where(F.col("degree") > max_degree)


def subject_hubs(facts: DataFrame, max_degree: int = MAX_DEGREE) -> DataFrame:
    """Return the subjects with more than ``max_degree`` objects for one predicate."""
    return find_hubs(facts, max_degree).where(F.col("side") == SUBJ)


def object_hubs(facts: DataFrame, max_degree: int = MAX_DEGREE) -> DataFrame:
    """Return the objects with more than ``max_degree`` subjects for one predicate."""
    return find_hubs(facts, max_degree).where(F.col("side") == OBJ)


def distinct_predicates(facts: DataFrame) -> DataFrame:
    """Return the distinct predicates in ``facts``."""
    return facts.select("pred").distinct()


def predicate_sizes(facts: DataFrame) -> DataFrame:
    """Return ``pred, n_facts`` for each predicate in ``facts``."""
    return facts.groupBy("pred").agg(F.count("*").alias("n_facts"))


def predicate_functionality(facts: DataFrame) -> DataFrame:
    """Compute each predicate's counts, maximum degrees, functionality and inverse functionality."""
    entity_degrees = (
        to_edges(facts)
        .groupBy(*ENTITY_POSITION_KEY)
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.col("entity") == F.col("other")).alias("loops"),
        )
    )
    is_subject = F.col("side") == SUBJ
    totals = entity_degrees.groupBy("pred").agg(
        F.sum(F.when(is_subject, F.col("degree"))).alias("n_facts"),
        F.count_if(is_subject).alias("n_subjects"),
        F.count_if(~is_subject).alias("n_objects"),
        F.max(F.when(is_subject, F.col("degree"))).alias("max_subj_degree"),
        F.max(F.when(~is_subject, F.col("degree"))).alias("max_obj_degree"),
        F.sum(F.when(is_subject, F.col("loops"))).alias("n_loops"),
    )
    return totals.withColumns(
        {
            "functionality": F.col("n_subjects") / F.col("n_facts"),
            "inverse_functionality": F.col("n_objects") / F.col("n_facts"),
        }
    )


def single_valued_predicates(
    facts: DataFrame, min_functionality: float = 0.9
) -> DataFrame:
    """Return the predicates with at least ``min_functionality`` distinct subjects per fact."""
    subject_degrees = facts.groupBy("pred", "subj").agg(F.count("*").alias("degree"))
    return (
        subject_degrees.groupBy("pred")
        .agg((F.count("*") / F.sum("degree")).alias("functionality"))
        .where(F.col("functionality") >= min_functionality)
        .select("pred")
    )


def degree_histogram(facts: DataFrame) -> DataFrame:
    """Count entities and facts per position and ``bucket`` (degree rounded down to a power of two)."""
    bucket = F.expr("shiftleft(1L, length(bin(degree)) - 1)").alias("bucket")
    return (
        degrees(facts)
        .groupBy(*POSITION_KEY, bucket)
        .agg(F.count("*").alias("n_entities"), F.sum("degree").alias("n_facts"))
    )


def _prefilter_hub_edges(facts: DataFrame, max_degree: int) -> DataFrame:
    """Return a superset of the hub edges by keeping hash buckets with over ``max_degree`` rows."""
    measured_facts = measure_table(facts)
    if measured_facts.is_small:
        return to_edges(facts)
    n_buckets = (
        int(2 * measured_facts.n_rows / max(_BUCKET_LOAD_FACTOR * max_degree, 1)) + 1
    )
    bucketed_edges = to_edges(facts).withColumn(
        "_bucket", F.pmod(F.xxhash64(*ENTITY_POSITION_KEY), F.lit(n_buckets))
    )
    hot_buckets = (
        bucketed_edges.groupBy("_bucket").count().where(F.col("count") > max_degree)
    )
    return bloom_prefilter(
        bucketed_edges, store(hot_buckets.select("_bucket")), ["_bucket"]
    )
