"""Count the distinct predictions and the support of many rules in a single shuffle.

Each rule body and head is assigned a bit. Derivations and facts are grouped by entity pair, giving
one row per pair with two bitmaps: the bodies that derive the pair and the heads that hold for it.
Bitmaps are partially aggregated before the shuffle, so a pair with many derivations causes no skew,
and derivations are not duplicated for rules that share a body. A rule predicts the pairs with its
body bit set, and is supported by those that also have its head bit set.

Large rule sets are split into pages, each with its own bit assignment, to keep rows narrow.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.operators.rules import RULE_COLUMNS, RuleSet
from hornwork.plans.joins import balanced_join, find_hot_keys
from hornwork.plans.scratch import materialize, store
from hornwork.plans.tasks import bounded_tasks
from hornwork.settings import shuffle_partitions, task_rows

RULES_PER_PAGE = 2048
_WORD_BITS = 64
_PAGE_PAIR_KEY = ["page", "subj", "obj"]
# Estimate used to size tasks. Spark coalesces partitions if a rule set derives fewer pairs.
_PAIRS_PER_TRIPLE = 6


class BitmapCounter:
    """Assigns bits to a rule set's bodies and heads, and computes rule counts from the bitmaps.

    A *label* names a set of triples, such as ``support`` for the facts. Each label becomes an
    output column that counts the rule's predictions in that set.
    """

    def __init__(self, rules: RuleSet, rules_per_page: int = RULES_PER_PAGE):
        n_pages = max(1, math.ceil(rules.table.n_rows / rules_per_page))
        page_window = Window.partitionBy("page")
        self._rules = store(
            rules.df.select("body_id", *RULE_COLUMNS)
            .withColumn("page", F.pmod(F.xxhash64("body_id"), F.lit(n_pages)))
            .withColumn(
                "body_bit", F.dense_rank().over(page_window.orderBy("body_id")) - 1
            )
            .withColumn(
                "head_bit", F.dense_rank().over(page_window.orderBy("head")) - 1
            )
            .withColumn(
                "previous_head", F.lag("head").over(page_window.orderBy("head"))
            ),
            last_body=F.max("body_bit"),
            last_head=F.max("head_bit"),
        )
        self._body_words = (self._rules.metrics["last_body"] or 0) // _WORD_BITS + 1
        self._head_words = (self._rules.metrics["last_head"] or 0) // _WORD_BITS + 1

    def count_hits(
        self, derivations: DataFrame, **labeled_triples: DataFrame
    ) -> DataFrame:
        """Return ``n_predictions`` and a count per label for each rule that has predictions."""
        return self.count(
            self.pair_sets(derivations, labeled_triples), list(labeled_triples)
        )

    def count_shifts(self, derivations: DataFrame, facts: DataFrame) -> DataFrame:
        """Return each rule's count deltas between the rows flagged ``before`` and ``after``.

        Pairs with unchanged bitmaps are filtered out before the bitmaps are exploded.
        """
        signs = {"before": -1, "after": 1}
        snapshot_aggs = [
            F.struct(
                _bitmap_agg(0, self._body_words, snapshot).alias("bodies"),
                _bitmap_agg(self._body_words, self._head_words, snapshot).alias(
                    "support"
                ),
                F.lit(sign).alias("n_pairs"),
            ).alias(snapshot)
            for snapshot, sign in signs.items()
        ]
        bitmaps = (
            self._bits(derivations, [facts], *signs)
            .groupBy(*_PAGE_PAIR_KEY)
            .agg(*snapshot_aggs)
        )
        changed = bitmaps.where(
            "before.bodies != after.bodies OR before.support != after.support"
        )
        return self.count(
            changed.select("page", F.inline(F.array(*signs))), ["support"]
        )

    def count_judged(self, derivations: DataFrame, facts: DataFrame) -> DataFrame:
        """Return the rule counts plus ``n_judged``, the predictions whose subject has a head fact.

        Derivations and facts are shuffled once, by subject. Subjects too large for one task are
        aggregated by pair instead, and joined to their head bitmaps afterwards.
        """
        # The join to the bodies implies this filter. Every branch needs it for shuffle reuse.
        derivations = derivations.where("body_id IS NOT NULL")
        hot_subjects = find_hot_keys(derivations, ["subj"])
        labels = ["support", "n_judged"]
        unskewed_dfs = [
            df.join(hot_subjects, "subj", "left_anti") for df in (derivations, facts)
        ]
        derivations, facts = (
            df.join(hot_subjects, "subj", "left_semi") for df in (derivations, facts)
        )
        per_subject = (
            self.pair_sets(derivations, {"support": facts})
            .groupBy("page", "subj", "bodies", "support")
            .agg(F.sum("n_pairs").alias("n_pairs"))
            .join(self.subject_sets(facts, "n_judged"), ["page", "subj"], "left")
        )
        body_rows = self._judged_members(*unskewed_dfs).unionByName(
            self._members(per_subject, labels)
        )
        return self._totals(body_rows, labels)

    def pair_sets(
        self, derivations: DataFrame, labeled_triples: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return ``page, subj, obj, n_pairs``, a ``bodies`` bitmap and a head bitmap per label."""
        bitmap_aggs = [_bitmap_agg(0, self._body_words).alias("bodies")]
        for index, label in enumerate(labeled_triples):
            bitmap_aggs.append(
                _bitmap_agg(self._first_word(index), self._head_words).alias(label)
            )
        pairs = self._bits(derivations, labeled_triples.values()).groupBy(
            *_PAGE_PAIR_KEY
        )
        return pairs.agg(*bitmap_aggs, F.lit(1).alias("n_pairs"))

    def without(
        self, bitmaps: DataFrame, labels: Iterable[str], excluded: str
    ) -> DataFrame:
        """Clear the ``excluded`` label's bits from ``labels`` in a :meth:`pair_sets` result."""

        def clear_excluded_bits(label: str) -> Column:
            words = [
                f"{label}[{word}] & ~{excluded}[{word}]"
                for word in range(self._head_words)
            ]
            return F.array(*map(F.expr, words))

        return bitmaps.withColumns(
            {label: clear_excluded_bits(label) for label in labels}
        )

    def subject_sets(self, facts: DataFrame, name: str) -> DataFrame:
        """Return ``page, subj`` and a bitmap of the heads for which the subject has a fact."""
        head_bitmap = _bitmap_agg(0, self._head_words).alias(name)
        return self._head_bits(facts).groupBy("page", "subj").agg(head_bitmap)

    def count(self, bitmaps: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Count pairs per rule. Identical bitmaps are grouped first, so few need exploding."""
        return self._totals(self._members(bitmaps, labels), labels)

    @staticmethod
    def _members(bitmaps: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Explode distinct bitmaps into ``page, body_bit, n_pairs`` and each label's heads."""
        return (
            bitmaps.groupBy("page", "bodies", *labels)
            .agg(F.sum("n_pairs").alias("n_pairs"))
            .select("*", F.posexplode("bodies").alias("word_no", "word"))
            .where("word != 0")
            .withColumn("offset", F.expr(f"explode(sequence(0, {_WORD_BITS - 1}))"))
            .where("getbit(word, offset) = 1")
            .withColumn("body_bit", F.col("word_no") * _WORD_BITS + F.col("offset"))
            .select("page", "body_bit", "n_pairs", *labels)
        )

    def _judged_members(self, derivations: DataFrame, facts: DataFrame) -> DataFrame:
        """Like :meth:`_members`, but return a row per body and pair using one sort per subject."""
        subject_window = Window.partitionBy("page", "subj")
        # Heads have the higher bits, so each body row sorts after all the head rows of its pair.
        pair_window = Window.partitionBy(*_PAGE_PAIR_KEY).orderBy(F.desc("bit"))
        running_window = pair_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        head_aggs = _bitmap_word_aggs(self._first_word(0), self._head_words)
        return (
            self._bits(derivations, [facts])
            .repartition(shuffle_partitions(facts.sparkSession), "page", "subj")
            .select(
                "*",
                F.array(*[word.over(running_window) for word in head_aggs]).alias(
                    "support"
                ),
                F.lag("bit").over(pair_window).alias("previous_bit"),
            )
            .where("previous_bit IS DISTINCT FROM bit")
            .withColumn(
                "n_judged", F.array(*[word.over(subject_window) for word in head_aggs])
            )
            .where(F.col("bit") < self._body_words * _WORD_BITS)
            .selectExpr(
                "page", "bit AS body_bit", "1L AS n_pairs", "support", "n_judged"
            )
        )

    def _totals(self, body_rows: DataFrame, labels: Sequence[str]) -> DataFrame:
        has_head = (
            f"getbit({{}}[head_bit DIV {_WORD_BITS}], head_bit % {_WORD_BITS}) = 1"
        )
        hit_counts = [
            F.expr(f"sum(if({has_head.format(label)}, n_pairs, 0)) AS {label}")
            for label in labels
        ]
        return (
            balanced_join(body_rows, self._rules, ["page", "body_bit"])
            .groupBy(*RULE_COLUMNS)
            .agg(*hit_counts, F.sum("n_pairs").alias("n_predictions"))
        )

    def _bits(
        self, derivations: DataFrame, triple_dfs: Iterable[DataFrame], *flags: str
    ) -> DataFrame:
        """Map each derivation and labeled triple to the ``bit`` it sets for its entity pair."""
        bodies = self._rules.where("rule_id = body_id")
        bodies = bodies.select("body_id", "page", F.col("body_bit").alias("bit"))
        bits = balanced_join(derivations, bodies, "body_id").select(
            *_PAGE_PAIR_KEY, *flags, "bit"
        )
        for index, triples in enumerate(triple_dfs):
            bit = F.col("bit") + self._first_word(index) * _WORD_BITS
            bits = bits.union(
                self._head_bits(triples).select(*_PAGE_PAIR_KEY, *flags, bit)
            )
        return bits

    def _first_word(self, label_index: int) -> int:
        return self._body_words + label_index * self._head_words

    def _head_bits(self, triples: DataFrame) -> DataFrame:
        heads = self._rules.where("previous_head IS DISTINCT FROM head")
        heads = heads.select(
            F.col("head").alias("pred"), "page", F.col("head_bit").alias("bit")
        )
        return balanced_join(triples, heads, "pred")


def run_scaled_counts(
    counts: DataFrame, *triples: DataFrame, n_triples: int | None = None
) -> DataFrame:
    """Materialize ``counts`` with parallelism scaled to the number of input triples.

    If the graph is small enough for one task, ``counts`` is returned unchanged. The triples are
    counted unless ``n_triples`` provides an upper bound.
    """
    if n_triples is None:
        n_triples = sum(df.count() for df in triples)
    n_pairs = _PAIRS_PER_TRIPLE * n_triples
    if n_pairs <= task_rows(counts.sparkSession):
        return counts
    with bounded_tasks(counts.sparkSession, n_pairs):
        return materialize(counts)


def _bitmap_agg(first_word: int, n_words: int, flag: str = "true") -> Column:
    """Aggregate the flagged rows' ``bit`` values into an array covering the given word range."""
    return F.array(*_bitmap_word_aggs(first_word, n_words, flag))


def _bitmap_word_aggs(
    first_word: int, n_words: int, flag: str = "true"
) -> list[Column]:
    bit_mask = f"shiftleft(1L, bit % {_WORD_BITS})"
    return [
        F.expr(f"bit_or(if({flag} AND bit DIV {_WORD_BITS} = {word}, {bit_mask}, 0L))")
        for word in range(first_word, first_word + n_words)
    ]
