"""Select redundant facts to drop because rules can rederive them from the remaining facts.

A *grounding* of a fact is a derivation of it from other facts. Derivable facts are numbered in
pseudo-random order and decided in parallel rounds, with conflicts resolved in favour of the lower
id, as in Luby's algorithm for maximal independent sets. Each round operates on rows ``fact,
dropped, first, second``, one per remaining valid grounding of an undecided or dropped fact.
``first`` and ``second`` are its undecided premises, or null if a premise is guaranteed to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import premise
from hornwork.operators.derivation import derivations, attach_rule_heads
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.rules import BODY_COLUMNS, Rules, RuleSet
from hornwork.plans.joins import lookup_values
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import Table, materialize, store

_KEEP, _DROP, _DROP_FOR_GOOD = 0, 1, 2
_MAX_LONG = 2**63 - 1


def compress_facts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Add ``derivable`` and ``kept`` flags to each fact.

    Every dropped fact can be derived from kept facts in one step. The dropped set is maximal: no
    other fact can be dropped without violating this guarantee.
    """
    rules = RuleSet.of(rules)
    triple = F.struct(*TRIPLE_COLUMNS)
    derived = materialize(
        attach_rule_heads(derivations(facts, rules), rules, *BODY_COLUMNS).where(
            (premise(1) != triple) & ~premise(2).eqNullSafe(triple)
        )
    )
    derivable = (
        derived.select(*TRIPLE_COLUMNS)
        .distinct()
        .join(facts, TRIPLE_COLUMNS, "left_semi")
    )
    numbered = store(
        number_rows(derivable, [F.xxhash64(*TRIPLE_COLUMNS), *TRIPLE_COLUMNS], "fact")
    )

    fact_ids = numbered.select(triple, "fact")
    groundings = lookup_values(
        derived, fact_ids, fact=triple, first=premise(1), second=premise(2)
    )
    groundings = _materialize_groundings(
        groundings.dropna(subset="fact").withColumn("dropped", F.lit(False))
    )
    dropped_ids = numbered.df.select("fact").limit(0)
    while groundings.metrics["n_undecided"]:
        decisions = store(_decide_facts(groundings.df))
        dropped_ids = dropped_ids.union(
            decisions.df.where(F.col("decision") != _KEEP).select("fact")
        )
        previous = groundings
        groundings = _materialize_groundings(
            _remaining_groundings(groundings.df, decisions)
        )
        previous.release()

    drop_flags = numbered.df.join(
        dropped_ids.distinct().withColumn("gone", F.lit(True)), "fact", "left"
    )
    return facts.join(drop_flags, TRIPLE_COLUMNS, "left").select(
        *TRIPLE_COLUMNS,
        F.col("fact").isNotNull().alias("derivable"),
        F.col("gone").isNull().alias("kept"),
    )


def _materialize_groundings(groundings: DataFrame) -> Table:
    deduplicated = groundings.select("fact", "dropped", "first", "second").distinct()
    return store(deduplicated, n_undecided=F.count_if(~F.col("dropped")))


def _decide_facts(groundings: DataFrame) -> DataFrame:
    """Return ``fact, decision`` for the facts that can be decided in this round.

    The undecided fact with the lowest id is always decided. Each fact selects the grounding whose
    undecided premises have the highest ids. If the fact is already dropped, or has a lower id than
    those premises, it blocks them from being dropped in this round. A premise shared by all
    groundings of a dropped fact must be kept, as must a fact with no remaining groundings.
    """
    min_premise = F.coalesce(F.least("first", "second"), F.lit(_MAX_LONG)).alias(
        "early"
    )
    max_premise = F.greatest("first", "second").alias("late")
    best_groundings = (
        groundings.groupBy("fact", "dropped")
        .agg(
            F.max(F.struct(min_premise, max_premise)).alias("ground"),
            F.min(min_premise).alias("earliest"),
            F.count("*").alias("n_grounds"),
        )
        .select("*", "ground.*")
    )

    def build_vote(target_col: str, **flags: Column) -> Column:
        flag_names = ["grounded", "safe", "blocked", "needed"]
        flag_cols = [flags.get(name, F.lit(False)).alias(name) for name in flag_names]
        return F.struct(F.col(target_col).alias("fact"), *flag_cols)

    is_dropped = F.col("dropped")
    has_priority = F.col("fact") < F.col("early")
    is_safe = F.col("early") == _MAX_LONG
    in_all_groundings = F.col("early") == F.col("earliest")
    votes = F.array(
        build_vote(
            "fact",
            grounded=F.lit(True),
            safe=is_safe,
            blocked=(is_dropped & ~is_safe) | ~has_priority,
        ),
        build_vote(
            "early",
            blocked=is_dropped | has_priority,
            needed=is_dropped & in_all_groundings,
        ),
        build_vote(
            "late",
            blocked=is_dropped | has_priority,
            needed=is_dropped & (F.col("n_grounds") == 1),
        ),
        build_vote("earliest"),
    )
    decision = F.when(F.bool_or("needed") | ~F.bool_or("grounded"), _KEEP).when(
        ~F.bool_or("blocked"),
        F.when(F.bool_or("safe"), _DROP_FOR_GOOD).otherwise(_DROP),
    )
    return (
        best_groundings.select(F.inline(votes))
        .where(F.col("fact") < _MAX_LONG)
        .groupBy("fact")
        .agg(decision.alias("decision"))
        .dropna(subset="decision")
    )


def _remaining_groundings(groundings: DataFrame, decisions: Table) -> DataFrame:
    """Apply the decisions and return the groundings needed for the next round."""
    with_decisions = lookup_values(
        groundings, decisions, on_fact="fact", on_first="first", on_second="second"
    )
    is_pending = F.coalesce("on_fact", F.lit(_DROP)) == _DROP
    is_valid = F.greatest("on_first", "on_second", F.lit(_KEEP)) == _KEEP
    return with_decisions.where(is_pending & is_valid).select(
        "fact",
        (F.col("dropped") | F.col("on_fact").isNotNull()).alias("dropped"),
        F.when(F.col("on_first").isNull(), F.col("first")).alias("first"),
        F.when(F.col("on_second").isNull(), F.col("second")).alias("second"),
    )
