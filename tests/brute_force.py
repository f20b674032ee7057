"""Brute-force Python reference implementation of rule semantics, for small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

Triple = tuple[str, str, str]

# The subject and object variables of each body atom, by rule type.
BODIES = {
    1: ["xy"],
    2: ["yx"],
    3: ["zx", "zy"],
    4: ["xz", "zy"],
    5: ["zx", "yz"],
    6: ["xz", "yz"],
}


class Rule(NamedTuple):
    rule_id: int
    rule_type: int
    head: str
    body1: str
    body2: str | None = None
    support: int = 10
    n_predictions: int = 10

    @property
    def confidence(self) -> float:
        return self.support / self.n_predictions


class Derivation(NamedTuple):
    triple: Triple
    via: str | None
    premises: tuple[Triple, ...]


def bindings(facts: Iterable[Triple], rule: Rule) -> list[list[dict]]:
    """Return, for each body atom, the variable bindings of every matching fact."""
    return [
        [
            {**dict(zip(variables, fact[1:])), "fact": fact}
            for fact in facts
            if fact[0] == pred
        ]
        for pred, variables in zip([rule.body1, rule.body2], BODIES[rule.rule_type])
    ]


def derivations(facts: Iterable[Triple], rule: Rule) -> Iterator[Derivation]:
    left_bindings, *rest = bindings(facts, rule)
    if not rest:
        for left in left_bindings:
            yield Derivation((rule.head, left["x"], left["y"]), None, (left["fact"],))
        return
    right_by_join_key = defaultdict(list)
    for right in rest[0]:
        right_by_join_key[right["z"]].append(right)
    for left in left_bindings:
        for right in right_by_join_key[left["z"]]:
            yield Derivation(
                (rule.head, left["x"], right["y"]),
                left["z"],
                (left["fact"], right["fact"]),
            )


def predictions(facts: Iterable[Triple], rule: Rule) -> set[Triple]:
    return {derivation.triple for derivation in derivations(facts, rule)}


def compute_rule_counts(facts: set[Triple], rule: Rule) -> tuple[int, int, int]:
    """Count the support, derivations and predictions of a large two-atom rule, subject by subject."""
    join_keys_by_subj = defaultdict(list)
    objects_by_join_key = defaultdict(set)
    known_objects = defaultdict(set)
    left_bindings, right_bindings = bindings(facts, rule)
    for left in left_bindings:
        join_keys_by_subj[left["x"]].append(left["z"])
    for right in right_bindings:
        objects_by_join_key[right["z"]].add(right["y"])
    for pred, subj, obj in facts:
        known_objects[pred, subj].add(obj)

    support = n_derivations = n_predictions = 0
    for subj, join_keys in join_keys_by_subj.items():
        predicted = set().union(*[objects_by_join_key[key] for key in join_keys])
        support += len(predicted & known_objects[rule.head, subj])
        n_derivations += sum(len(objects_by_join_key[key]) for key in join_keys)
        n_predictions += len(predicted)
    return support, n_derivations, n_predictions


def is_pruned(facts: Iterable[Triple], rule: Rule, max_degree: int) -> bool:
    if rule.rule_type <= 2:
        return False
    left_degrees, right_degrees = (
        Counter(binding["z"] for binding in atom) for atom in bindings(facts, rule)
    )
    return any(
        degree > max_degree for degree in (left_degrees & right_degrees).values()
    )


def scores(
    facts: set[Triple], rules: Iterable[Rule], max_degree: int
) -> dict[int, tuple]:
    """Return the support and prediction count of each unpruned rule, keyed by rule id."""
    unpruned_rules = (rule for rule in rules if not is_pruned(facts, rule, max_degree))
    predictions_by_rule = {
        rule.rule_id: predictions(facts, rule) for rule in unpruned_rules
    }
    return {
        rule_id: (len(triples & facts), len(triples))
        for rule_id, triples in predictions_by_rule.items()
    }


def best_rules(facts: Iterable[Triple], rules: Iterable[Rule]) -> dict[Triple, Rule]:
    best_by_triple = {}
    for rule in sorted(rules, key=lambda rule: (-rule.confidence, rule.rule_id)):
        for triple in predictions(facts, rule):
            best_by_triple.setdefault(triple, rule)
    return best_by_triple
