"""Queries that return rule derivations and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.shapes import has_two_atoms
from hornwork.operators import derivation, scoring
from hornwork.operators.facts import dedup_facts
from hornwork.operators.profiling import find_hubs
from hornwork.operators.rules import BODY_PREDICATES
from hornwork.queries.definitions import INFERENCE_CTE, MINING_CTE
from hornwork.sources.dataset import Dataset


def extract_body_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts matching the rule book's two-atom bodies, keyed by join entity."""
    dataset = Dataset(spark, data_dir)
    return derivation.get_body_edges(
        dedup_facts(dataset.table("facts")), dataset.rule_book()
    )


BODY_EDGES_SQL = f"""
WITH {INFERENCE_CTE},
atoms AS (
    SELECT rule_type, 1 AS atom, body1 AS pred, side1 AS side FROM sided
    UNION SELECT rule_type, 2, body2, side2 FROM sided)
SELECT rule_type, atom, pred, entity AS z, other FROM atoms JOIN edge USING (pred, side)"""


def apply_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's implication rules: ``h(x, y)`` from ``q(x, y)``."""
    return _derivations_of_type(spark, data_dir, 1)


def apply_type2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's inverse rules: ``h(x, y)`` from ``q(y, x)``."""
    return _derivations_of_type(spark, data_dir, 2)


def apply_type3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's rules that join on subject and pair the objects."""
    return _derivations_of_type(spark, data_dir, 3)


def apply_type4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's chain rules from ``x`` through ``z`` to ``y``."""
    return _derivations_of_type(spark, data_dir, 4)


def apply_type5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's chain rules from ``y`` through ``z`` to ``x``."""
    return _derivations_of_type(spark, data_dir, 5)


def apply_type6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations of the rule book's rules that join on object and pair the subjects."""
    return _derivations_of_type(spark, data_dir, 6)


def apply_rules_salted(
    spark: SparkSession, data_dir: str, max_group_size: int = 500
) -> DataFrame:
    """Return all rule book derivations, salting skewed join keys by ``max_group_size``."""
    dataset = Dataset(spark, data_dir)
    facts, rules = dataset.facts_and(dataset.rule_book(), BODY_PREDICATES)
    return derivation.apply_rules(facts, rules, max_group_size)


DERIVATIONS_SQL = (
    f"WITH {INFERENCE_CTE} SELECT d.* FROM derivation d JOIN book USING (rule_id)"
)
TYPE1_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 1"
TYPE2_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 2"
TYPE3_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 3"
TYPE4_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 4"
TYPE5_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 5"
TYPE6_DERIVATIONS_SQL = f"{DERIVATIONS_SQL} WHERE rule_type = 6"


def derivations_through_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule book derivations whose join entity is a hub in either body atom."""
    dataset = Dataset(spark, data_dir)
    facts, rules = dataset.facts_and(
        dataset.rule_book().where(has_two_atoms()), BODY_PREDICATES
    )
    return derivation.derivations_through_hubs(facts, rules, find_hubs(facts))


HUB_DERIVATIONS_SQL = f"""
WITH {INFERENCE_CTE}
SELECT d.* FROM derivation d JOIN meeting USING (rule_id, via)
WHERE degree1 > 100 OR degree2 > 100"""


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct predictions of each rule in the rule book, with derivation counts."""
    dataset = Dataset(spark, data_dir)
    return derivation.distinct_predictions(
        *dataset.facts_and(dataset.rule_book(), BODY_PREDICATES)
    )


PREDICTIONS_SQL = f"WITH {INFERENCE_CTE} SELECT * EXCLUDE (known) FROM prediction"


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule book's predictions, flagging those that are known facts."""
    dataset = Dataset(spark, data_dir)
    return _get_labelled_predictions(dataset, dataset.rule_book())


LABELLED_PREDICTIONS_SQL = f"WITH {INFERENCE_CTE} SELECT * FROM prediction"


def rule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule book's rules with their support and prediction counts."""
    dataset = Dataset(spark, data_dir)
    return scoring.compute_rule_stats(
        _get_labelled_predictions(dataset, dataset.rule_book()), dataset.rule_book()
    )


RULE_BOOK_STATS_SQL = f"""
WITH {INFERENCE_CTE}
SELECT rule_id, rule_type, head, body1, body2, support, n_predictions
FROM book JOIN stats USING (rule_id)"""


def apply_one_atom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of one-atom candidates, flagging those that are known facts."""
    dataset = Dataset(spark, data_dir)
    facts, rules = dataset.facts_and(dataset.candidates().where(~has_two_atoms()))
    return derivation.label_predictions(
        derivation.apply_rules(facts, rules).drop("via"), facts
    )


ONE_ATOM_PREDICTIONS_SQL = f"""
WITH {MINING_CTE}
SELECT rule_id, pred, subj, obj, known
FROM prediction JOIN candidate USING (rule_id) WHERE rule_type <= 2"""


def apply_two_atom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule book's two-atom predictions with derivation counts and a known-fact flag."""
    dataset = Dataset(spark, data_dir)
    return _get_labelled_predictions(
        dataset, dataset.rule_book().where(has_two_atoms())
    )


TWO_ATOM_PREDICTIONS_SQL = f"{LABELLED_PREDICTIONS_SQL} SEMI JOIN sided USING (rule_id)"


def _derivations_of_type(
    spark: SparkSession, data_dir: str, rule_type: int
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    rules = dataset.rule_book().where(F.col("rule_type") == rule_type)
    return derivation.apply_rules(*dataset.facts_and(rules, BODY_PREDICATES))


def _get_labelled_predictions(dataset: Dataset, rules: DataFrame) -> DataFrame:
    facts, prepared_rules = dataset.facts_and(rules)
    return derivation.label_predictions(
        derivation.distinct_predictions(facts, prepared_rules), facts
    )
