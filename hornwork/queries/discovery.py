"""Jobs that discover rules and potential duplicate entities directly from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hornwork.functions.text import join_with_spaces
from hornwork.operators import discovery, traits, triangles
from hornwork.operators.facts import dedup_facts
from hornwork.operators.lines import get_type_declarations
from hornwork.operators.rules import RULE_PREDICATES, with_confidence
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.queries.definitions import FACT_CTE, SCHEMA_CTE, profile
from hornwork.sources.dataset import Dataset
from hornwork.sources.text import write_rule_files

# `body`: every two-atom rule body that occurs in the facts.
_BODY_CTE = f"""{profile()},
shape(rule_type, side1, side2) AS (
    VALUES (3, 'subj', 'subj'), (4, 'obj', 'subj'), (5, 'subj', 'obj'), (6, 'obj', 'obj')),
body AS MATERIALIZED (
    SELECT a.pred AS body1, a.side AS side1, b.pred AS body2, b.side AS side2,
           sum(a.degree * b.degree)::BIGINT AS n_derivations,
           max(least(a.degree, b.degree)) > 100 AS pruned
    FROM place a JOIN place b USING (entity) GROUP BY ALL)"""


def candidate_rules_from_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the well-typed rules that apply to the data as ``<output>/candidates-N`` files."""
    data = Dataset(spark, data_dir)
    facts = dedup_facts(data.table("facts"))
    rules = discovery.generate_schema_candidates(
        facts, get_type_declarations(data.schema())
    )
    line_col = join_with_spaces(*RULE_PREDICATES).alias("line")
    rule_lines = materialize(rules.select("rule_type", line_col, "n_derivations"))
    write_rule_files(
        rule_lines, f"{output or scratch_path(spark)}/candidates-%d", order="line"
    )
    return rule_lines


TYPED_CANDIDATES_SQL = f"""
WITH {FACT_CTE}, {SCHEMA_CTE}, {_BODY_CTE},
typed AS MATERIALIZED (
    SELECT rule_type, body1, body2, n_derivations,
           if(side1 = 'subj', q.obj_class, q.subj_class) AS subj_class,
           if(side2 = 'subj', r.obj_class, r.subj_class) AS obj_class
    FROM body JOIN shape USING (side1, side2)
    JOIN declared q ON q.pred = body1 JOIN declared r ON r.pred = body2
    WHERE if(side1 = 'subj', q.subj_class, q.obj_class)
        = if(side2 = 'subj', r.subj_class, r.obj_class)
    UNION ALL
    SELECT 1, pred, NULL, count(*), subj_class, obj_class
    FROM fact JOIN declared USING (pred) GROUP BY ALL
    UNION ALL
    SELECT 2, pred, NULL, count(*), obj_class, subj_class
    FROM fact JOIN declared USING (pred) GROUP BY ALL)
SELECT DISTINCT rule_type, concat_ws(' ', pred, body1, body2) AS line, n_derivations
FROM typed JOIN declared USING (subj_class, obj_class)
WHERE NOT (rule_type = 1 AND pred = body1)"""


def discover_one_atom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all implications, inverses and symmetric predicates with nonzero support."""
    return with_confidence(
        discovery.discover_one_atom_rules(Dataset(spark, data_dir).facts)
    )


ONE_ATOM_RULES_SQL = f"""
WITH {FACT_CTE}, {profile()},
sized AS (SELECT *, count(*) OVER (PARTITION BY pred, side) AS n_predictions FROM edge)
SELECT if(side = 'subj', 1, 2) AS rule_type, f.pred AS head, b.pred AS body1, count(*) AS support,
       n_predictions, support / n_predictions AS confidence
FROM sized b JOIN fact f ON f.subj = entity AND f.obj = other
WHERE NOT (side = 'subj' AND f.pred = b.pred) GROUP BY side, f.pred, b.pred, n_predictions"""


def discover_two_atom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score every unpruned two-atom rule with a support of at least 10."""
    facts = Dataset(spark, data_dir).numbered_facts
    return with_confidence(triangles.discover_two_atom_rules(facts))


TWO_ATOM_RULES_SQL = f"""
WITH {FACT_CTE}, {_BODY_CTE},
spoke AS MATERIALIZED (SELECT * FROM edge JOIN place USING (pred, side, entity)),
walk AS (
    SELECT a.pred AS body1, a.side AS side1, b.pred AS body2, b.side AS side2,
           a.other AS subj, b.other AS obj
    FROM spoke a JOIN spoke b USING (entity) WHERE a.degree <= 100
    UNION
    SELECT a.pred, a.side, b.pred, b.side, a.other, b.other
    FROM spoke a JOIN spoke b USING (entity) WHERE a.degree > 100 AND b.degree <= 100),
sized AS (SELECT body1, side1, body2, side2, count(*) AS n_predictions FROM walk GROUP BY ALL),
supported AS (
    SELECT pred AS head, body1, side1, body2, side2, count(*) AS support
    FROM walk JOIN fact USING (subj, obj) GROUP BY ALL HAVING support >= 10)
SELECT rule_type, head, body1, body2, support, n_predictions, support / n_predictions AS confidence
FROM supported JOIN sized USING (body1, side1, body2, side2)
JOIN body USING (body1, side1, body2, side2) JOIN shape USING (side1, side2) WHERE NOT pruned"""


def discover_rules_with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with constant objects, e.g. living in a given town implies a given citizenship."""
    return with_confidence(
        traits.discover_rules_with_constants(Dataset(spark, data_dir).facts)
    )


RULES_WITH_CONSTANTS_SQL = f"""
WITH {FACT_CTE},
frequent AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY pred, obj) AS n FROM fact QUALIFY n >= 20)
SELECT h.pred AS head, h.obj AS head_obj, b.pred AS body1, b.obj AS body_obj, count(*) AS support,
       b.n AS n_predictions, support / b.n AS confidence
FROM frequent h JOIN frequent b USING (subj) WHERE h.pred <> b.pred
GROUP BY h.pred, h.obj, b.pred, b.obj, b.n HAVING support >= 20 AND 2 * support >= b.n"""


def duplicate_entity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate entities that share at least three rare (pred, obj) pairs."""
    return traits.find_similar_entities(Dataset(spark, data_dir).facts)


SIMILAR_ENTITIES_SQL = f"""
WITH {FACT_CTE},
uncommon AS (SELECT * FROM fact QUALIFY count(*) OVER (PARTITION BY pred, obj) <= 100),
held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY subj) AS n FROM uncommon)
SELECT a.subj AS entity_a, b.subj AS entity_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM held a JOIN held b USING (pred, obj) WHERE a.subj < b.subj
GROUP BY a.subj, b.subj, a.n, b.n HAVING n_shared >= 3"""
