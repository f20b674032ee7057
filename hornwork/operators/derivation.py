"""Apply rules to facts to produce derivations and predictions.

A *derivation* is a variable binding under which every atom of a rule body matches a fact. It is a
row ``body_id, subj, obj, via``, where ``via`` is the join entity (null for one-atom bodies). Heads
are attached last, so a body shared by several rules is evaluated only once.

Facts must be deduplicated and non-null. They are scanned several times, so pass a materialized
table. Any extra boolean columns are *flags*, which are true for a derivation if they are true for
all of its premises.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import entity_columns_by_side, ends, has_two_atoms
from hornwork.operators.body_join import BodyJoin, compute_predicate_sizes
from hornwork.operators.facts import TRIPLE_COLUMNS, entities
from hornwork.operators.profiling import POSITION_KEY, skewed_entity_degrees
from hornwork.operators.rules import BODY_PREDICATES, Rules, RuleSet
from hornwork.plans.joins import balanced_join, prefilter_by_keys
from hornwork.plans.scratch import Table, store

BODY_PAIR_KEY = ["body_id", "subj", "obj"]


def one_atom_derivations(facts: DataFrame, bodies: Table) -> DataFrame:
    """Return the facts matching each one-atom body, reversed for type 2. Extra columns pass through."""
    bodies = bodies.where(~has_two_atoms())
    bodies = bodies.select("body_id", "rule_type", F.col("body1").alias("pred"))
    return balanced_join(facts, bodies, "pred").select(
        "body_id",
        *ends("subj", "obj", swap="rule_type = 2"),
        F.lit(None).cast(facts.schema["subj"].dataType).alias("via"),
        *[column for column in facts.columns if column not in TRIPLE_COLUMNS],
    )


def plan_body_join(facts: DataFrame, rules: RuleSet) -> BodyJoin | None:
    """Plan the ``join`` for :func:`derivations`, sized for skewed keys, or None if none is needed."""
    if not rules.needs_join:
        return None
    join = BodyJoin.from_smaller_atom(rules.bodies().df, compute_predicate_sizes(facts))
    return (
        join
        if join.broadcasts_partners
        else join.sized_by(skewed_entity_degrees(facts))
    )


def two_atom_derivations(
    facts: DataFrame,
    rules: RuleSet,
    skipping: Table | None = None,
    max_group_size: int | None = None,
    join: BodyJoin | None = None,
    between: Table | None = None,
) -> DataFrame:
    """Return the derivations of two-atom bodies, excluding the ``body_id, via`` keys in ``skipping``.

    An entity with more than about ``max_group_size`` facts in an atom is split across multiple tasks.
    ``join`` is an optional precomputed join plan. ``between`` is an optional table of entities; if
    given, only derivations with both endpoints in it are generated.
    """
    flags = _boolean_columns(facts)
    facts = facts.select(*TRIPLE_COLUMNS, *flags)
    join = join or BodyJoin.from_smaller_atom(
        rules.bodies().df, compute_predicate_sizes(facts)
    )
    starts = join.starts(facts)
    if skipping is not None:
        starts = balanced_join(starts, skipping, ["body_id", "via"], "left_anti")
    partners = join.partners(facts).withColumnsRenamed(
        {flag: f"partner_{flag}" for flag in flags}
    )
    if between is not None:
        starts = _semi_join(between, starts, "near")
        partners = _semi_join(between, partners, "far")
    derived = join.meet(starts, partners, max_group_size=max_group_size)
    return derived.selectExpr(
        *BODY_PAIR_KEY, "via", *[f"{f} AND partner_{f} AS {f}" for f in flags]
    )


def derivations(
    facts: DataFrame,
    rules: RuleSet,
    max_group_size: int | None = None,
    join: BodyJoin | None = None,
    between: Table | None = None,
) -> DataFrame:
    """Return the derivations of all rule bodies.

    Different variables may bind to the same entity, and one fact may match both atoms. The optional
    arguments are passed to :func:`two_atom_derivations` and only affect two-atom bodies.
    """
    derive_one_atom = partial(
        one_atom_derivations,
        facts.select(*TRIPLE_COLUMNS, *_boolean_columns(facts)),
        rules.bodies(),
    )
    if not rules.needs_join:
        return derive_one_atom()
    two_atom_df = two_atom_derivations(
        facts, rules, None, max_group_size, join, between
    )
    return (
        two_atom_df if rules.only_joins else derive_one_atom().unionByName(two_atom_df)
    )


def body_pairs(derived: DataFrame) -> DataFrame:
    """Aggregate to one row per body and predicted pair, with an ``n_derivations`` count."""
    return derived.groupBy(*BODY_PAIR_KEY).agg(F.count("*").alias("n_derivations"))


def attach_rule_heads(derived: DataFrame, rules: RuleSet, *columns: str) -> DataFrame:
    """Join each row to every rule with its body, adding the head as ``pred`` plus ``columns``."""
    heads = rules.select("body_id", "pred", *columns)
    return balanced_join(derived, heads, "body_id").drop("body_id")


def apply_rules(
    facts: DataFrame, rules: Rules, max_group_size: int | None = None
) -> DataFrame:
    """Return ``rule_id, pred, subj, obj, via`` for every derivation of every rule, without pruning."""
    rules = RuleSet.of(rules)
    derived = derivations(facts, rules, max_group_size)
    return attach_rule_heads(derived, rules, "rule_id").select(
        "rule_id", *TRIPLE_COLUMNS, "via"
    )


def distinct_predictions(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return each rule's distinct predictions as ``rule_id, pred, subj, obj, n_derivations``."""
    rules = RuleSet.of(rules)
    predictions = attach_rule_heads(
        body_pairs(derivations(facts, rules)), rules, "rule_id"
    )
    return predictions.select("rule_id", *TRIPLE_COLUMNS, "n_derivations")


def label_predictions(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a ``known`` column indicating whether the predicted triple is already a fact."""
    labelled = predictions.join(
        facts.select(*TRIPLE_COLUMNS, F.lit(True).alias("known")),
        TRIPLE_COLUMNS,
        "left",
    )
    return labelled.select(
        *predictions.columns, F.col("known").isNotNull().alias("known")
    )


def only_new(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the predictions that are not already facts."""
    return predictions.join(facts, TRIPLE_COLUMNS, "left_anti").select(
        *predictions.columns
    )


def derivations_through_hubs(
    facts: DataFrame, rules: Rules, hubs: DataFrame
) -> DataFrame:
    """Return the rows of :func:`apply_rules` whose join entity is a hub in either atom."""
    rules = RuleSet.of(rules)
    hub_keys = balanced_join(hubs, rules.atoms(), POSITION_KEY)
    hub_keys = store(
        hub_keys.select("body_id", F.col("entity").alias("via")).distinct()
    )

    join = BodyJoin.from_smaller_atom(rules.bodies().df, compute_predicate_sizes(facts))
    starts = balanced_join(
        join.starts(facts), hub_keys, ["body_id", "via"], "left_semi"
    )
    derived = join.meet(
        starts, prefilter_by_keys(join.partners(facts), hub_keys, ["via"])
    )
    return attach_rule_heads(derived, rules, "rule_id").select(
        "rule_id", *TRIPLE_COLUMNS, "via"
    )


def get_body_edges(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return the facts used by each rule type's body atoms, keyed by the join variable ``z``.

    The output columns are ``rule_type, atom, pred, z, other``.
    """
    rules = RuleSet.of(rules).with_two_atoms()
    atoms = rules.atoms().select("rule_type", "atom", *POSITION_KEY).distinct()
    body_facts = rules.relevant(facts, BODY_PREDICATES)
    edges = balanced_join(body_facts, atoms, "pred").withColumns(
        entity_columns_by_side("z", "other")
    )
    return edges.select("rule_type", "atom", "pred", "z", "other")


class IncrementalDeriver:
    """Finds the derivations that use any of a small set of seed facts, for incremental updates."""

    def __init__(self, rules: RuleSet):
        self.rules = rules
        self._join = BodyJoin.from_either_atom(rules.bodies().df)

    def of(self, seeds: Table, facts: DataFrame) -> DataFrame:
        """Return the derivations over ``facts`` with a premise in ``seeds``. Some may appear twice.

        Extra columns of both inputs pass through; those from ``facts`` describe the other
        premise and are null for one-atom bodies.
        """
        two_atom_df = self._join.spread_from(seeds, facts)
        one_atom_df = one_atom_derivations(seeds.df, self.rules.bodies())
        return one_atom_df.unionByName(
            two_atom_df.drop("backwards"), allowMissingColumns=True
        )

    def ends(self, seeds: DataFrame, facts: DataFrame) -> DataFrame:
        """Return the entities in ``seeds`` and the endpoints of their derivations (see :meth:`of`)."""
        return entities(seeds).union(self._join.reached_from(seeds, facts)).distinct()


def _semi_join(keys: Table, df: DataFrame, column: str) -> DataFrame:
    return balanced_join(df, keys.derive(keys.df.toDF(column)), column, "left_semi")


def _boolean_columns(facts: DataFrame) -> list[str]:
    return [name for name, data_type in facts.dtypes if data_type == "boolean"]
