"""Multi-step reasoning queries: closures, class inheritance, entity resolution and expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hornwork.jobs import chaining
from hornwork.jobs.expansion import ExpandingKnowledgeBase
from hornwork.operators import hierarchy
from hornwork.operators.compression import compress_facts
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.lines import get_type_declarations
from hornwork.operators.rules import COUNT_COLUMNS, with_confidence
from hornwork.operators.scoring import mine_rules
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.queries.definitions import (
    RULE_BOOK_CTE,
    CANDIDATE_CTE,
    FACT_CTE,
    SCHEMA_CTE,
    build_rule_application_ctes,
)
from hornwork.sources.dataset import Dataset
from hornwork.sources.files import Location
from hornwork.sources.parquet import write_partitioned
from hornwork.sources.text import write_schema

TRANSITIVE_PREDICATES = ("locatedIn", "subsidiaryOf", "sequelOf")


def mine_and_expand_knowledge_base(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept candidates that meet the thresholds and merge their predictions into stored facts."""
    return _expand_knowledge_base(spark, data_dir, output, times=1).facts.read()


def mine_and_expand_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three rounds of scoring and inference, and return the rules accepted in each round."""
    history = _expand_knowledge_base(spark, data_dir, output, times=3).history()
    return history.select("round", "rule_id", *COUNT_COLUMNS, "n_facts_after")


def _expand_knowledge_base(
    spark: SparkSession, data_dir: str, output: str | None, times: int
) -> ExpandingKnowledgeBase:
    dataset = Dataset(spark, data_dir)
    knowledge_base = ExpandingKnowledgeBase(
        Location(spark, output or scratch_path(spark))
    )
    knowledge_base.expand(dataset.table("facts"), dataset.candidates(), times)
    return knowledge_base


def _build_expansion_ctes(step: int, facts_table: str) -> str:
    return f"""{build_rule_application_ctes("candidate", facts_table, prune=True, tag=str(step))},
accepted{step} AS (SELECT * FROM stats{step} WHERE support >= 10 AND confidence >= 0.7),
grown{step} AS MATERIALIZED (
    SELECT * FROM {facts_table}
    UNION SELECT pred, subj, obj FROM prediction{step} SEMI JOIN accepted{step} USING (rule_id)),
history{step} AS (
    SELECT {step} AS round, rule_id, support, n_predictions,
           (SELECT count(*) FROM grown{step}) AS n_facts_after
    FROM accepted{step})"""


EXPANDED_FACTS_SQL = f"""
WITH {FACT_CTE}, {CANDIDATE_CTE}, {_build_expansion_ctes(1, "fact")}
SELECT *, 1::DOUBLE AS confidence, NULL::BIGINT AS rule_id FROM fact
UNION ALL
SELECT pred, subj, obj, max(confidence), first(rule_id ORDER BY confidence DESC, rule_id)
FROM prediction1 JOIN accepted1 USING (rule_id) WHERE NOT known GROUP BY ALL"""

EXPANSION_HISTORY_SQL = f"""
WITH {FACT_CTE}, {CANDIDATE_CTE},
{_build_expansion_ctes(1, "fact")}, {_build_expansion_ctes(2, "grown1")}, {_build_expansion_ctes(3, "grown2")}
SELECT * FROM history1 UNION ALL SELECT * FROM history2 UNION ALL SELECT * FROM history3"""


def forward_chain_closure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward-chain the trusted rules to a fixpoint, checkpointing each round."""
    dataset = Dataset(spark, data_dir)
    facts, rules = dataset.facts_and(dataset.trusted_rules())
    return chaining.forward_chain(facts, rules, output or scratch_path(spark))


# One forward-chaining step: apply the trusted rules to every row of the recursive CTE `closure`.
_CHAINING_STEP_SQL = """
    SELECT rule_id, confidence, head AS pred, if(rule_type = 1, a.subj, a.obj) AS subj,
           if(rule_type = 1, a.obj, a.subj) AS obj, a.mark AS mark1, NULL AS mark2
    FROM trusted JOIN recurring.closure a ON a.pred = body1 WHERE rule_type <= 2
    UNION ALL
    SELECT rule_id, confidence, head, if(rule_type IN (3, 5), a.obj, a.subj), b.other,
           a.mark, b.mark
    FROM trusted JOIN recurring.closure a ON a.pred = body1
    JOIN (SELECT pred, true AS by_subj, subj AS via, obj AS other, mark FROM recurring.closure
          UNION ALL SELECT pred, false, obj, subj, mark FROM recurring.closure) b
      ON b.pred = body2 AND by_subj = (rule_type IN (3, 4))
     AND via = if(rule_type IN (3, 5), a.subj, a.obj)
    WHERE rule_type >= 3"""

CLOSURE_SQL = f"""
WITH RECURSIVE {FACT_CTE}, {RULE_BOOK_CTE},
closure(pred, subj, obj, mark, best_rule) USING KEY (pred, subj, obj) AS (
    SELECT *, 0, NULL::BIGINT FROM fact
    UNION ALL
    SELECT pred, subj, obj, max(greatest(mark1, mark2)) + 1,
           first(rule_id ORDER BY confidence DESC, rule_id)
    FROM ({_CHAINING_STEP_SQL}) ANTI JOIN recurring.closure USING (pred, subj, obj) GROUP BY ALL)
SELECT pred, subj, obj, mark AS round, best_rule AS rule_id FROM closure WHERE mark > 0"""


def propagate_confidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every fact derivable from the trusted rules, multiplying confidences at each step."""
    dataset = Dataset(spark, data_dir)
    facts, rules = dataset.facts_and(dataset.trusted_rules())
    return chaining.propagate_confidence(facts, rules, output or scratch_path(spark))


PROPAGATED_SCORES_SQL = f"""
WITH RECURSIVE {FACT_CTE}, {RULE_BOOK_CTE},
closure(pred, subj, obj, mark) USING KEY (pred, subj, obj) AS (
    SELECT *, 1::DOUBLE FROM fact
    UNION ALL
    SELECT pred, subj, obj, max(confidence * mark1 * coalesce(mark2, 1)) AS score
    FROM ({_CHAINING_STEP_SQL}) LEFT JOIN recurring.closure held USING (pred, subj, obj)
    GROUP BY pred, subj, obj HAVING score > coalesce(max(held.mark), -1))
SELECT pred, subj, obj, mark AS score FROM closure ANTI JOIN fact USING (pred, subj, obj)"""


def compress_facts_by_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write retained facts and those the trusted rules derive from them to separate partitions."""
    dataset = Dataset(spark, data_dir)
    flagged = compress_facts(dataset.facts, dataset.trusted_rules())
    return write_partitioned(flagged, "kept", output or scratch_path(spark))


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of each of ``TRANSITIVE_PREDICATES``, with hop counts."""
    raw_facts = Dataset(spark, data_dir).table("facts")
    return hierarchy.transitive_closure(
        hierarchy.facts_of(raw_facts, *TRANSITIVE_PREDICATES)
    )


TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE {FACT_CTE},
reach(pred, subj, obj, hops) USING KEY (pred, subj, obj) AS (
    SELECT *, 1 FROM fact WHERE pred IN {TRANSITIVE_PREDICATES}
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT r.pred, r.subj, f.obj, hops + 1
        FROM reach r JOIN fact f ON f.pred = r.pred AND f.subj = r.obj)
    ANTI JOIN recurring.reach USING (pred, subj, obj))
SELECT * FROM reach"""


def inherit_entity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's direct classes and those inherited through the class hierarchy."""
    return hierarchy.entity_classes(Dataset(spark, data_dir).table("facts"))


_MEMBERSHIP_CTE = """
membership(entity, class_name, depth) USING KEY (entity, class_name) AS (
    SELECT subj, obj, 0 FROM fact WHERE pred = 'instanceOf'
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT entity, obj AS class_name, depth + 1
        FROM membership m JOIN fact ON pred = 'subclassOf' AND subj = m.class_name)
    ANTI JOIN recurring.membership USING (entity, class_name))"""

ENTITY_CLASSES_SQL = (
    f"WITH RECURSIVE {FACT_CTE}, {_MEMBERSHIP_CTE} SELECT * FROM membership"
)


def induce_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each predicate's domain and range from its facts and write them to a schema file."""
    argument_types = materialize(
        hierarchy.induce_schema(Dataset(spark, data_dir).table("facts"))
    )
    write_schema(argument_types, output or scratch_path(spark, "schema"))
    return argument_types


INDUCED_SCHEMA_SQL = f"""
WITH RECURSIVE {FACT_CTE}, {_MEMBERSHIP_CTE},
occupant AS (
    SELECT * FROM (
        SELECT pred, 'subj' AS side, subj AS entity FROM fact
        UNION SELECT pred, 'obj', obj FROM fact)),
total AS (
    SELECT pred, side, count(*) AS n_entities,
           count(*) FILTER (entity IN (SELECT entity FROM membership)) AS n_typed
    FROM occupant GROUP BY pred, side),
fitting AS (
    SELECT pred, side, class_name, count(*) / n_typed AS coverage
    FROM occupant JOIN membership USING (entity) JOIN total USING (pred, side)
    GROUP BY pred, side, class_name, n_typed HAVING 10 * count(*) >= 9 * n_typed),
rarest AS (
    SELECT fitting.* FROM fitting
    JOIN (SELECT class_name, count(*) AS n_members FROM membership GROUP BY ALL) USING (class_name)
    QUALIFY row_number() OVER (PARTITION BY pred, side ORDER BY n_members, class_name) = 1)
SELECT * FROM total LEFT JOIN rarest USING (pred, side)"""


def type_check_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate facts against the schema's domains and ranges, and return the violations.

    Valid and invalid facts are written to separate partitions.
    """
    dataset = Dataset(spark, data_dir)
    checked = hierarchy.type_check(
        dataset.table("facts"), get_type_declarations(dataset.schema())
    )
    written = write_partitioned(checked, "passes", output or scratch_path(spark))
    return written.where("NOT passes").select(*TRIPLE_COLUMNS, "subj_fits", "obj_fits")


TYPE_VIOLATIONS_SQL = f"""
WITH RECURSIVE {FACT_CTE}, {SCHEMA_CTE}, {_MEMBERSHIP_CTE},
classes AS (SELECT entity, list(class_name) AS names FROM membership GROUP BY entity),
tried AS (
    SELECT pred, subj, obj, coalesce(list_contains(s.names, subj_class), true) AS subj_ok,
           coalesce(list_contains(o.names, obj_class), true) AS obj_ok
    FROM fact JOIN declared USING (pred)
    LEFT JOIN classes s ON s.entity = subj LEFT JOIN classes o ON o.entity = obj)
SELECT pred, subj, obj, bool_or(subj_ok) AS subj_fits, bool_or(obj_ok) AS obj_fits
FROM tried GROUP BY pred, subj, obj HAVING NOT bool_or(subj_ok AND obj_ok)"""


def same_as_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of ``sameAs`` links and assign each a canonical name."""
    return hierarchy.same_as_clusters(Dataset(spark, data_dir).table("facts"))


_CLUSTER_CTE = """
link AS (
    SELECT subj AS a, obj AS b FROM fact WHERE pred = 'sameAs'
    UNION SELECT obj, subj FROM fact WHERE pred = 'sameAs'),
linked(entity, peer) AS (
    SELECT a, a FROM link UNION SELECT entity, b FROM linked JOIN link ON a = peer),
cluster AS (
    SELECT entity, min(peer) AS canonical, count(*) AS cluster_size FROM linked GROUP BY entity)"""

SAME_AS_CLUSTERS_SQL = (
    f"WITH RECURSIVE {FACT_CTE}, {_CLUSTER_CTE} SELECT * FROM cluster"
)


def score_rules_on_merged_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates after merging ``sameAs`` entities, so aliases do not cause missed matches."""
    dataset = Dataset(spark, data_dir)
    merged_facts = materialize(hierarchy.merge_equal_entities(dataset.table("facts")))
    return with_confidence(
        mine_rules(merged_facts, dataset.candidates()).select("rule_id", *COUNT_COLUMNS)
    )


MERGED_SCORES_SQL = f"""
WITH RECURSIVE {FACT_CTE}, {CANDIDATE_CTE}, {_CLUSTER_CTE},
merged AS MATERIALIZED (
    SELECT DISTINCT pred, coalesce(s.canonical, subj) AS subj, coalesce(o.canonical, obj) AS obj
    FROM fact f LEFT JOIN cluster s ON s.entity = f.subj LEFT JOIN cluster o ON o.entity = f.obj
    WHERE pred <> 'sameAs'),
{build_rule_application_ctes("candidate", "merged", prune=True)}
SELECT * FROM stats"""
