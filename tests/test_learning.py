"""Tests that evaluate models on held-out data or against an exact solution."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hornwork.learning.classes import predict_entity_classes
from tests import samples
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_df, make_rules_df


def area_under_curve(positives, negatives) -> float:
    ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (ranks.mean() - (len(positives) + 1) / 2) / len(negatives)


@pytest.mark.parametrize("own_labels", [[], ["Town"], ["Rare", "Person"]])
def test_own_labels_do_not_leak_into_prediction(spark, own_labels):
    facts = [("livesIn", name, "rome") for name in ("ann", "bob", "probe")]
    facts += [
        ("only", "probe", "probe"),
        ("instanceOf", "rome", "Town"),
        ("odd", "lone", "lone"),
    ]
    facts += [("instanceOf", name, "Person") for name in ("ann", "bob")]
    facts += [("instanceOf", "probe", label) for label in own_labels]
    predictions_df = predict_entity_classes(make_facts_df(spark, facts))
    class_by_entity = dict(rows(predictions_df, "entity", "predicted_class"))
    assert class_by_entity["probe"] == class_by_entity["lone"] == "Person"


def test_classes_match_leave_one_out_naive_bayes(spark, as_at_scale):
    rng = random.Random(2)
    facts = samples.random_facts(2, size=60)
    features = defaultdict(set)
    for pred, subj, obj in facts:
        features[subj].add((pred, "subj"))
        features[obj].add((pred, "obj"))
    labels = {
        (e, c)
        for e in sorted(features)
        for c in rng.sample("ABCDEFG", rng.randint(0, 2))
    }

    def rank_key(entity, label):
        members = [
            features[name] for name, cls in labels if cls == label and name != entity
        ]
        counts = np.array(
            [
                sum(feature in member for member in members)
                for feature in features[entity]
            ]
        )
        likelihoods = (counts + 0.1) / (
            sum(map(len, members)) + 0.1 * 2 * len(samples.PREDICATES)
        )
        return (
            not counts.any(),
            -round(np.log(len(members) * likelihoods.prod() + 1e-99), 9),
            label,
        )

    labeled_facts = [*facts, *[("instanceOf", *label) for label in labels]]
    actual = rows(
        predict_entity_classes(make_facts_df(spark, labeled_facts)),
        "entity",
        "predicted_class",
    )
    assert dict(actual) == {
        name: min(rank_key(name, c) for c in "ABCDEFG")[2] for name in features
    }
