"""Common table expressions (CTEs) shared by the jobs' reference SQL queries."""

from __future__ import annotations

TOKENS_EXPR = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
COMPLETE_TRIPLE_CONDITION = "pred IS NOT NULL AND subj IS NOT NULL AND obj IS NOT NULL"

# `fact`: the knowledge base (distinct triples without nulls).
FACT_CTE = f"fact AS MATERIALIZED (SELECT DISTINCT pred, subj, obj FROM facts WHERE {COMPLETE_TRIPLE_CONDITION})"

# `stated`: one triple per valid dump line. `dumped`: the same triples, deduplicated.
FACT_DUMP_CTE = f"""
stated AS (
    SELECT t[1] AS pred, t[2] AS subj, t[3] AS obj
    FROM (SELECT {TOKENS_EXPR} AS t FROM fact_lines) WHERE len(t) = 3),
dumped AS MATERIALIZED (SELECT DISTINCT * FROM stated)"""

# `listed`: the schema's predicates with their IDs. `declared`: their domains and ranges.
SCHEMA_CTE = f"""
entry AS (SELECT line_no, {TOKENS_EXPR} AS t FROM schema_lines),
listed AS MATERIALIZED (
    SELECT t[1] AS pred, (row_number() OVER (ORDER BY min(line_no)))::INT AS pred_id
    FROM entry WHERE len(t) > 0 GROUP BY t[1]),
declared AS (
    SELECT DISTINCT t[1] AS pred, t[2] AS subj_class, t[3] AS obj_class
    FROM entry WHERE len(t) >= 3)"""

# `candidate`: the valid candidate rules.
CANDIDATE_CTE = f"""{SCHEMA_CTE},
candidate AS MATERIALIZED (
    SELECT rule_type * 100000000::BIGINT + line_no AS rule_id, rule_type,
           t[1] AS head, t[2] AS body1, t[3] AS body2
    FROM (SELECT *, {TOKENS_EXPR} AS t FROM rule_lines)
    WHERE len(t) = if(rule_type <= 2, 2, 3) AND list_has_all((SELECT list(pred) FROM listed), t))"""

# `book`: the rule book with confidence scores. `trusted`: its high-confidence rules.
RULE_BOOK_CTE = """
book AS (
    SELECT rule_id, rule_type, head, body1, if(rule_type > 2, body2, NULL) AS body2,
           support / n_predictions AS confidence
    FROM rule_book),
trusted AS (SELECT * FROM book WHERE confidence >= 0.8)"""

# `edit`: the valid change records. `last_edit`: the latest change for each triple.
CHANGES_CTE = f"""
edit AS (
    SELECT DISTINCT * FROM fact_changes
    WHERE op IN ('add', 'remove') AND {COMPLETE_TRIPLE_CONDITION} AND changed_at IS NOT NULL),
last_edit AS (
    SELECT * FROM edit
    QUALIFY row_number() OVER (
        PARTITION BY pred, subj, obj ORDER BY changed_at DESC, change_id DESC) = 1)"""

# `edited`: the knowledge base after applying all changes.
UPDATED_FACTS_CTE = f"""{CHANGES_CTE},
edited AS MATERIALIZED (
    SELECT pred, subj, obj FROM fact ANTI JOIN last_edit USING (pred, subj, obj)
    UNION ALL SELECT pred, subj, obj FROM last_edit WHERE op = 'add')"""


def profile(facts_table: str = "fact", tag: str = "") -> str:
    """Build the CTEs ``edge`` (facts in both directions) and ``place`` (entity degrees)."""
    return f"""
edge{tag} AS MATERIALIZED (
    SELECT pred, 'subj' AS side, subj AS entity, obj AS other FROM {facts_table}
    UNION ALL SELECT pred, 'obj', obj, subj FROM {facts_table}),
place{tag} AS MATERIALIZED (
    SELECT pred, side, entity, count(*) AS degree FROM edge{tag} GROUP BY ALL)"""


def build_rule_application_ctes(
    rules_table: str, facts_table: str = "fact", prune: bool = False, tag: str = ""
) -> str:
    """Build the CTEs that apply rules to facts.

    They include ``meeting``, ``kept``, ``derivation``, ``prediction`` and ``stats``. ``tag`` is
    appended to each CTE name so that one query can apply rules more than once.
    """
    prune_clause = f"ANTI JOIN shared_hub{tag} USING (rule_id)" if prune else ""
    return f"""{profile(facts_table, tag)},
sided{tag} AS MATERIALIZED (
    SELECT *, if(rule_type IN (3, 5), 'subj', 'obj') AS side1,
              if(rule_type IN (3, 4), 'subj', 'obj') AS side2
    FROM {rules_table} WHERE rule_type >= 3),
opening{tag} AS MATERIALIZED (
    SELECT rule_id, head, body2, side2, entity AS via, other
    FROM sided{tag} JOIN edge{tag} ON pred = body1 AND side = side1),
meeting{tag} AS MATERIALIZED (
    SELECT rule_id, via, count(*) AS degree1, degree AS degree2
    FROM opening{tag} JOIN place{tag} ON pred = body2 AND side = side2 AND entity = via
    GROUP BY ALL),
shared_hub{tag} AS (SELECT * FROM meeting{tag} WHERE degree1 > 100 AND degree2 > 100),
kept{tag} AS MATERIALIZED (SELECT * FROM {rules_table} {prune_clause}),
kept_opening{tag} AS MATERIALIZED (SELECT * FROM opening{tag} SEMI JOIN kept{tag} USING (rule_id)),
derivation{tag} AS MATERIALIZED (
    SELECT rule_id, head AS pred, if(rule_type = 1, f.subj, f.obj) AS subj,
           if(rule_type = 1, f.obj, f.subj) AS obj, NULL::VARCHAR AS via
    FROM kept{tag} JOIN {facts_table} f ON f.pred = body1 WHERE rule_type <= 2
    UNION ALL
    SELECT rule_id, head, o.other, e.other, via
    FROM kept_opening{tag} o JOIN edge{tag} e ON pred = body2 AND side = side2 AND entity = via),
prediction{tag} AS MATERIALIZED (
    SELECT rule_id, d.pred, d.subj, d.obj, count(*) AS n_derivations, f.pred IS NOT NULL AS known
    FROM derivation{tag} d LEFT JOIN {facts_table} f USING (pred, subj, obj) GROUP BY ALL),
stats{tag} AS MATERIALIZED (
    SELECT rule_id, count(*) FILTER (known) AS support, count(*) AS n_predictions,
           count(*) FILTER (known) / count(*) AS confidence
    FROM prediction{tag} GROUP BY ALL)"""


def build_inference_ctes(
    rules_table: str, facts_table: str = "fact", tag: str = ""
) -> str:
    """Extend :func:`build_rule_application_ctes` with ``inferred``: the best rule per prediction."""
    return f"""{build_rule_application_ctes(rules_table, facts_table, tag=tag)},
inferred{tag} AS MATERIALIZED (
    SELECT pred, subj, obj, confidence, rule_id, n_derivations, known
    FROM prediction{tag} JOIN {rules_table} USING (rule_id)
    QUALIFY row_number() OVER (
        PARTITION BY pred, subj, obj ORDER BY confidence DESC, rule_id) = 1)"""


# Apply the candidate rules (with pruning), the full rule book and the trusted rules, respectively.
MINING_CTE = f"{FACT_CTE}, {CANDIDATE_CTE}, {build_rule_application_ctes('candidate', prune=True)}"
INFERENCE_CTE = f"{FACT_CTE}, {RULE_BOOK_CTE}, {build_inference_ctes('book')}"
TRUSTED_INFERENCE_CTE = (
    f"{FACT_CTE}, {RULE_BOOK_CTE}, {build_inference_ctes('trusted')}"
)

# `premise`: the fact matched by each body atom in each derivation from the rule book.
PREMISE_CTE = """
premise AS (
    SELECT d.*, 1 AS atom, body1 AS used_pred,
           CASE WHEN rule_type = 2 THEN obj WHEN rule_type IN (3, 5) THEN via ELSE subj END
               AS used_subj,
           CASE WHEN rule_type = 1 THEN obj WHEN rule_type IN (4, 6) THEN via ELSE subj END
               AS used_obj
    FROM derivation d JOIN book USING (rule_id)
    UNION ALL
    SELECT d.*, 2, body2, if(rule_type IN (3, 4), via, obj), if(rule_type IN (3, 4), obj, via)
    FROM derivation d JOIN book USING (rule_id) WHERE rule_type >= 3)"""
