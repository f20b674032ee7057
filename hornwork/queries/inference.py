"""Jobs that infer facts from the rule book and use them to curate the knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hornwork.operators import curation, inference
from hornwork.operators.rules import BODY_PREDICATES
from hornwork.plans.scratch import materialize
from hornwork.queries.definitions import (
    INFERENCE_CTE,
    PREMISE_CTE,
    TRUSTED_INFERENCE_CTE,
)
from hornwork.sources.dataset import Dataset

_SINGLE_VALUED_CTE = """
single_valued AS (
    SELECT pred FROM fact GROUP BY pred HAVING 10 * count(DISTINCT subj) >= 9 * count(*))"""


def infer_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each predicted triple with its highest confidence and the corresponding rule."""
    data = Dataset(spark, data_dir)
    facts, rules = data.facts_and(data.rule_book(), BODY_PREDICATES)
    return materialize(inference.infer_facts(facts, rules), output)


INFERRED_FACTS_SQL = (
    f"WITH {INFERENCE_CTE} SELECT pred, subj, obj, confidence, rule_id FROM inferred"
)


def combine_rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new triple by combining the confidences of all rules that predict it."""
    data = Dataset(spark, data_dir)
    return inference.combine_evidence(*data.facts_and(data.rule_book()))


COMBINED_EVIDENCE_SQL = f"""
WITH {INFERENCE_CTE},
voice AS (
    SELECT pred, subj, obj, max(confidence) AS confidence
    FROM prediction JOIN book USING (rule_id) WHERE NOT known
    GROUP BY pred, subj, obj, rule_type, body1, body2)
SELECT pred, subj, obj, count(*) AS n_rules, max(confidence) AS best_confidence,
       1 - product(1 - confidence) AS combined
FROM voice GROUP BY ALL"""


def explain_inferred_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance of each new triple: its best rule and the premises that rule used."""
    data = Dataset(spark, data_dir)
    return inference.explain_new_facts(*data.facts_and(data.rule_book()))


EXPLANATIONS_SQL = f"""
WITH {INFERENCE_CTE}, {PREMISE_CTE},
written AS (SELECT *, concat_ws(' ', used_pred, used_subj, used_obj) AS used FROM premise)
SELECT pred, subj, obj, rule_id, n_derivations, min(via) AS via,
       first(used ORDER BY via) FILTER (atom = 1) AS premise1,
       first(used ORDER BY via) FILTER (atom = 2) AS premise2
FROM inferred JOIN written USING (rule_id, pred, subj, obj) WHERE NOT known GROUP BY ALL"""


def answer_link_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 new entities for each link prediction query."""
    data = Dataset(spark, data_dir)
    new_facts = inference.infer_new_facts(*data.facts_and(data.rule_book()))
    return inference.answer_questions(new_facts, data.table("link_questions"))


ANSWERS_SQL = f"""
WITH {INFERENCE_CTE},
offer AS (
    SELECT pred, subj AS entity, 'obj' AS wanted, obj AS answer, confidence
    FROM inferred WHERE NOT known
    UNION ALL SELECT pred, obj, 'subj', subj, confidence FROM inferred WHERE NOT known)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY confidence DESC, answer))::INT AS rank,
       answer, confidence
FROM link_questions JOIN offer USING (pred, entity, wanted) QUALIFY rank <= 10"""


def rule_counterexamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trusted-rule predictions for which the knowledge base has only different objects."""
    data = Dataset(spark, data_dir)
    return curation.find_counterexamples(*data.facts_and(data.trusted_rules()))


COUNTEREXAMPLES_SQL = f"""
WITH {TRUSTED_INFERENCE_CTE}
SELECT rule_id, pred, subj, p.obj, count(*) AS n_known, min(f.obj) AS known_obj
FROM prediction p JOIN fact f USING (pred, subj) WHERE NOT known GROUP BY ALL"""


def fill_single_valued_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute one object for each subject that is missing a value for a single-valued predicate."""
    data = Dataset(spark, data_dir)
    return curation.impute_missing_values(*data.facts_and(data.rule_book()))


IMPUTED_VALUES_SQL = f"""
WITH {INFERENCE_CTE}, {_SINGLE_VALUED_CTE}
SELECT pred, subj, obj, confidence, count(*) OVER (PARTITION BY pred, subj) - 1 AS n_rivals,
       lead(confidence) OVER best_first AS rival_confidence
FROM inferred SEMI JOIN single_valued USING (pred) ANTI JOIN fact USING (pred, subj)
WINDOW best_first AS (PARTITION BY pred, subj ORDER BY confidence DESC, obj)
QUALIFY row_number() OVER best_first = 1"""


def suspect_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag facts that no rule supports and a trusted rule contradicts, and propose corrections."""
    data = Dataset(spark, data_dir)
    return curation.find_suspect_facts(*data.facts_and(data.rule_book()))


SUSPECT_FACTS_SQL = f"""
WITH {INFERENCE_CTE}, {_SINGLE_VALUED_CTE},
unbacked AS (
    SELECT * FROM fact SEMI JOIN single_valued USING (pred)
    ANTI JOIN inferred USING (pred, subj, obj))
SELECT pred, subj, u.obj, p.obj AS proposed_obj, confidence, rule_id
FROM unbacked u JOIN prediction p USING (pred, subj) JOIN trusted USING (rule_id) WHERE NOT known
QUALIFY row_number() OVER (
    PARTITION BY pred, subj, u.obj ORDER BY confidence DESC, rule_id, p.obj) = 1"""


def critical_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts that the trusted rules' new triples depend on, to prioritize verification."""
    data = Dataset(spark, data_dir)
    return curation.find_critical_facts(*data.facts_and(data.trusted_rules()))


CRITICAL_FACTS_SQL = f"""
WITH {TRUSTED_INFERENCE_CTE}, {PREMISE_CTE},
total AS (
    SELECT pred, subj, obj, sum(n_derivations) AS n_total
    FROM prediction WHERE NOT known GROUP BY ALL),
reliance AS (
    SELECT used_pred, used_subj, used_obj, pred, subj, obj, n_total, count(*) AS n_uses
    FROM (SELECT DISTINCT * EXCLUDE (atom) FROM premise) JOIN total USING (pred, subj, obj)
    GROUP BY ALL)
SELECT used_pred AS pred, used_subj AS subj, used_obj AS obj, count(*) AS n_supported,
       count(*) FILTER (n_uses = n_total) AS n_dependent
FROM reliance GROUP BY used_pred, used_subj, used_obj"""
