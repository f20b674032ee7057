"""Predict an entity's class from the predicate positions it occurs in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.text import join_with_spaces
from hornwork.operators.facts import drop_incomplete_triples, to_edges
from hornwork.operators.hierarchy import INSTANCE_OF, facts_of
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import store
from hornwork.settings import shuffle_partitions

# Feature shared by all entities. Supplies the most common classes as a fallback without evidence.
_ANY_ENTITY = "any"
# Additive smoothing applied to every (feature, class) count.
_SMOOTHING = 0.1
# Approximate number of (profile, class) pairs that each task scores and holds in memory.
_CANDIDATES_PER_TASK = 250_000


def predict_entity_classes(triples: DataFrame) -> DataFrame:
    """Return ``(entity, labelled, predicted_class)`` for each entity with a non-class fact.

    The model is multinomial naive Bayes over predicate positions. It is count-based, so an entity's
    own labels can be subtracted exactly, giving leave-one-out predictions.

    Entities with the same feature set share a *profile*, whose classes are ranked once. Each entity
    then compares only its own labels and the top classes of that ranking.
    """
    non_class_facts = drop_incomplete_triples(triples).where(
        F.col("pred") != INSTANCE_OF
    )
    positions = to_edges(non_class_facts).select(
        "entity", join_with_spaces("side", "pred").alias("feature")
    )
    features = F.sort_array(F.collect_list("feature")).alias("features")
    entity_features = positions.distinct().groupBy("entity").agg(features)
    labels = facts_of(triples, INSTANCE_OF).groupBy(F.col("subj").alias("entity"))
    labels = labels.agg(F.collect_list("obj").alias("labels"))
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("features", "labels")
    }
    entities = entity_features.join(labels, "entity", "full").withColumns(
        non_null_arrays
    )
    max_labels = F.coalesce(F.max(F.size("labels")), F.lit(0))
    entity_table, n_features = run_concurrently(
        triples.sparkSession,
        lambda: store(entities, most=max_labels),
        lambda: 2 * non_class_facts.select("pred").distinct().count(),
    )
    # The top max_labels + 1 classes always include one that is not among an entity's labels.
    top_k = entity_table.metrics["most"] + 1
    model = _NaiveBayesModel(entity_table.df, n_features, top_k)

    samples = entity_table.df.where("size(features) > 0")
    ranked = lookup_values(
        samples, store(model.rankings(samples.select("features"))), ranking="features"
    )
    other_classes = F.filter(
        "ranking", lambda candidate: ~F.array_contains("labels", candidate["label"])
    )
    candidates = ranked.select(
        "entity",
        (F.size("labels") > 0).alias("labelled"),
        F.array_min(other_classes).alias("option"),
    )
    return (
        candidates.unionByName(model.own_options(samples), allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            F.max("labelled").alias("labelled"),
            F.min("option")["label"].alias("predicted_class"),
        )
    )


class _NaiveBayesModel:
    """Class sizes and (feature, class) co-occurrence counts.

    An ``option`` is a struct for a candidate class ``label``; more likely classes sort first.
    """

    def __init__(self, entities: DataFrame, n_features: int, top_k: int):
        self.n_features, self.depth = n_features, top_k
        training = entities.select("features", F.explode("labels").alias("label"))
        size_aggs = F.count("*").alias("n_members"), F.sum(F.size("features")).alias(
            "n_words"
        )
        self.classes = store(training.groupBy("label").agg(*size_aggs))
        top_classes = self.classes.df.orderBy(F.desc("n_members"), "label").limit(top_k)
        self.counts = store(
            training.select(F.explode("features").alias("feature"), "label")
            .groupBy("feature", "label")
            .count()
            .union(top_classes.select(F.lit(_ANY_ENTITY), "label", F.lit(0)))
        )

    def rankings(self, features: DataFrame) -> DataFrame:
        """Return ``(features, ranking)``: each profile's top candidates, without leave-one-out.

        If the model can be broadcast, a profile's classes are scored and truncated in one task.
        """
        numbered = features.distinct().withColumn(
            "profile", F.monotonically_increasing_id()
        )
        profiles = store(numbered)
        n_candidates = profiles.n_rows * self.classes.n_rows
        n_tasks = max(
            shuffle_partitions(features.sparkSession),
            n_candidates // _CANDIDATES_PER_TASK,
        )
        feature = F.explode(F.array_append("features", _ANY_ENTITY)).alias("feature")
        partitioned = _with_feature_count(profiles.df.repartition(n_tasks, "profile"))
        feature_counts = balanced_join(
            partitioned.select("profile", "length", feature), self.counts, "feature"
        )
        scored = self._options(feature_counts, "profile", own=0)
        top_candidates = first_rows(scored, ["profile"], ["option"], self.depth)
        ranked = top_candidates.groupBy("profile").agg(
            F.collect_list("option").alias("ranking")
        )
        return partitioned.join(ranked, "profile").select("features", "ranking")

    def own_options(self, samples: DataFrame) -> DataFrame:
        """Return ``(entity, option)`` for each entity's own labels, using leave-one-out counts."""
        labelled = _with_feature_count(samples).withColumn("label", F.explode("labels"))
        feature = F.explode("features").alias("feature")
        occurrences = labelled.select("entity", "length", "label", feature)
        feature_counts = balanced_join(occurrences, self.counts, ["feature", "label"])
        return self._options(feature_counts, "entity", own=1)

    def _options(self, feature_counts: DataFrame, key: str, own: int) -> DataFrame:
        evidence = F.sum(F.log1p((F.col("count") - own) / _SMOOTHING)).alias("evidence")
        class_evidence = feature_counts.groupBy(key, "length", "label").agg(evidence)
        candidates = balanced_join(
            class_evidence, self.classes.where(F.col("n_members") > own), "label"
        )
        return candidates.select(key, self._option(own).alias("option"))

    def _option(self, own: int) -> Column:
        """Build a sort key that ranks classes with evidence first, by score, then others by size."""
        evidence = F.col("evidence")
        length = F.col("length")
        normalizer = (F.col("n_words") - own * length) / _SMOOTHING + self.n_features
        log_likelihood = F.when(
            evidence > 0, evidence - length * F.log(normalizer)
        ).otherwise(0)
        # Round so that ties break by label, regardless of floating-point summation order.
        cost = F.rint((F.log(F.col("n_members") - own) + log_likelihood) * -1e9)
        return F.struct((evidence == 0).alias("is_guess"), cost.alias("cost"), "label")


def _with_feature_count(df: DataFrame) -> DataFrame:
    return df.withColumn("length", F.size("features"))
