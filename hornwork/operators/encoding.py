"""Dictionary encoding and decoding of predicates and entities."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.text import join_with_spaces
from hornwork.operators.facts import drop_incomplete_triples, entities
from hornwork.operators.profiling import predicate_sizes
from hornwork.operators.rules import COUNT_COLUMNS, RULE_PREDICATES
from hornwork.plans.joins import balanced_join, has_hot_key
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import Table, materialize, measure_table, store

# Id shared by all predicates that are not listed in the schema.
UNLISTED_PREDICATE_ID = -1
# Placeholders for an id missing from the dictionary, in published rules and annotated reports respectively.
UNDEFINED_PREDICATE = "Undefined_predicate"
UNKNOWN_PREDICATE = "UnKnown Pred"

# Computes the replacement for a value that is missing from a mapping.
Fallback = Callable[[Column], Column]


def build_predicate_dictionary(schema: DataFrame) -> DataFrame:
    """Return ``pred, pred_id`` for the schema's predicates, numbered from 1 by first appearance."""
    first_seen = schema.groupBy("pred").agg(F.min("line_no").alias("line_no"))
    numbered = number_rows(first_seen, ["line_no"], "pred_id")
    return numbered.select("pred", F.col("pred_id").cast("int"))


def build_predicate_vocabulary(facts: DataFrame, predicates: DataFrame) -> DataFrame:
    """Return ``pred, pred_id, n_facts`` for every predicate in the dictionary or the facts."""
    return predicates.join(predicate_sizes(facts), "pred", "full").fillna(
        {"pred_id": UNLISTED_PREDICATE_ID, "n_facts": 0}
    )


def build_entity_dictionary(facts: DataFrame) -> DataFrame:
    """Return ``entity, entity_id`` for all subjects and objects, numbered from 1 in code point order."""
    return number_rows(entities(facts), ["entity"], "entity_id")


def _null_fallback(old: Column) -> Column:
    return F.lit(None)


def translate(
    df: DataFrame,
    columns: Sequence[str],
    mapping: Table,
    missing: Fallback = _null_fallback,
) -> DataFrame:
    """Replace the values in ``columns`` using ``mapping``, a two-column old-to-new lookup table.

    Nulls are preserved. A value that is not in the mapping is replaced with ``missing(value)``.
    """
    result = df
    # Drop each old value right after its lookup so it is not shuffled in the next column's join.
    for column in columns:
        lookup = mapping.derive(mapping.df.toDF(column, "_new"))
        old = F.col(column)
        joined = balanced_join(
            result, lookup, column, "left", left_keys=df.select(column)
        )
        new = F.when(old.isNotNull(), F.coalesce("_new", missing(old)))
        result = joined.withColumn(column, new).select(*df.columns)
    return result


def encode_facts(
    facts: DataFrame, predicates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Encode facts as ids and deduplicate. Unlisted predicates share one id, so their facts may merge."""
    pred_ids = measure_table(predicates.select("pred", "pred_id"))
    entity_ids = measure_table(dictionary.select("entity", "entity_id"))
    with_pred_ids = translate(
        facts, ["pred"], pred_ids, lambda name: F.lit(UNLISTED_PREDICATE_ID)
    )
    return remap_entities(with_pred_ids, entity_ids)


def with_entity_hashes(df: DataFrame) -> DataFrame:
    """Return the distinct facts with entities replaced by 64-bit hashes, for approximate jobs.

    Hashes need no dictionary and are deterministic across runs, but rare collisions are possible.
    """
    hashes = {column: F.xxhash64(column) for column in ("subj", "obj")}
    return drop_incomplete_triples(df).withColumns(hashes).distinct()


def remap_entities(
    df: DataFrame, mapping: Table, missing: Fallback = _null_fallback
) -> DataFrame:
    """Apply ``mapping`` to the subjects and objects of raw rows and return the distinct facts."""
    triples = drop_incomplete_triples(df)
    if not mapping.is_small and has_hot_key(triples, triples.columns):
        # Deduplicate first, since identical rows would all land in one partition of a shuffle join.
        triples = materialize(triples.distinct())
    return translate(triples, ["subj", "obj"], mapping, missing).distinct()


def decode_facts(
    facts: DataFrame, predicates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Replace the ids in ``pred, subj, obj`` with names. Unlisted predicates decode to null."""
    with_pred_names = translate(
        facts, ["pred"], measure_table(predicates.select("pred_id", "pred"))
    )
    return translate(
        with_pred_names,
        ["subj", "obj"],
        measure_table(dictionary.select("entity_id", "entity")),
    )


def encode_rules(rules: DataFrame, predicates: DataFrame) -> DataFrame:
    """Replace the rules' predicate names with ids.

    An unlisted predicate raises an error with its name when the result is evaluated.
    """

    def raise_unlisted_error(name: Column) -> Column:
        return F.raise_error(
            F.concat(F.lit("A rule names the unlisted predicate "), name)
        )

    return translate(
        rules,
        RULE_PREDICATES,
        measure_table(predicates.select("pred", "pred_id")),
        raise_unlisted_error,
    )


def decode_rules(
    rules: DataFrame, predicates: DataFrame, missing: str = UNDEFINED_PREDICATE
) -> DataFrame:
    """Replace the rules' predicate ids with names."""
    pred_names = measure_table(predicates.select("pred_id", "pred"))
    return translate(rules, RULE_PREDICATES, pred_names, lambda pred_id: F.lit(missing))


def annotate_rule_stats(
    stats: DataFrame, rules: DataFrame, predicates: DataFrame
) -> DataFrame:
    """Format encoded statistics as ``rule_id, line``, prefixing each line with its predicate names."""
    lines = stats.select(
        "rule_id",
        join_with_spaces("rule_id", *RULE_PREDICATES, *COUNT_COLUMNS).alias("line"),
        # Make duplicate rows unique so the join can distribute them across partitions.
        F.monotonically_increasing_id().alias("copy"),
    )
    rule_names = get_rule_names(rules, predicates)
    return prepend_rule_names(
        lines if rule_names.is_small else materialize(lines), rule_names
    ).drop("copy")


def get_rule_names(rules: DataFrame, predicates: DataFrame) -> Table:
    """Return ``rule_id, names`` with each encoded rule's predicate names, formatted for reports."""
    decoded = decode_rules(rules, predicates, UNKNOWN_PREDICATE)
    return store(
        decoded.select("rule_id", join_with_spaces(*RULE_PREDICATES).alias("names"))
    )


def prepend_rule_names(lines: DataFrame, rule_names: Table) -> DataFrame:
    """Prefix each ``line`` with its rule's predicate names, or two placeholders if the rule is missing."""
    prefix = F.coalesce("names", F.lit(f"{UNKNOWN_PREDICATE} {UNKNOWN_PREDICATE}"))
    annotated = balanced_join(lines, rule_names, "rule_id", "left")
    return annotated.withColumn("line", join_with_spaces(prefix, "line")).drop("names")
