"""Split rules and facts into self-contained groups that can be mined as separate jobs.

The size of a rule set is the number of facts whose predicate is referenced by any of its rules.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.operators.encoding import translate
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.profiling import predicate_sizes
from hornwork.operators.rules import RULE_COLUMNS, RULE_PREDICATES
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import Table, materialize, store

_PACKED_BIN_SCHEMA = (
    "bin long, preds array<long>, sizes array<long>, size long, members array<long>"
)
# Approximate number of bins per block. Each task merges the bins of two blocks.
BLOCK_BINS = 1024


def split_mining_input(
    facts: DataFrame, rules: DataFrame, output: str, max_share: float = 0.25
) -> DataFrame:
    """Group the rules, write them with their facts, and return them with their group assignments.

    No multi-rule group exceeds ``max_share`` of all facts, and no two groups can be merged within
    that limit. Adds ``rule_facts``, ``group_no`` and ``group_facts``. Facts are written once,
    partitioned by predicate; :func:`read_group` reads only the partitions that a group needs.
    """
    numbered = predicate_sizes(facts).withColumn(
        "pred_no", F.monotonically_increasing_id()
    )
    predicates, rules = run_concurrently(
        facts.sparkSession,
        lambda: store(numbered, f"{output}/predicates", n_facts=F.sum("n_facts")),
        lambda: materialize(rules.select(*RULE_COLUMNS)),
    )
    capacity = math.ceil((predicates.metrics["n_facts"] or 0) * max_share)
    grouped, _ = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            _group_rules(rules, predicates, capacity), f"{output}/rules"
        ),
        lambda: _write_facts(facts, rules, predicates, f"{output}/facts"),
    )
    return grouped


def read_group(
    spark: SparkSession, output: str, group_no: int
) -> tuple[DataFrame, DataFrame]:
    """Read the facts and rules of one group."""
    rules = spark.read.parquet(f"{output}/rules").where(F.col("group_no") == group_no)
    used_preds = spark.read.parquet(f"{output}/predicates").join(
        _explode_rule_predicates(rules), "pred", "left_semi"
    )
    partition_values = [row.pred_no for row in used_preds.select("pred_no").collect()]
    facts = spark.read.parquet(f"{output}/facts").where(
        F.col("pred_no").isin(partition_values)
    )
    return facts.select(*TRIPLE_COLUMNS), rules.select(*RULE_COLUMNS)


def _explode_rule_predicates(rules: DataFrame) -> DataFrame:
    return rules.select("rule_id", F.explode(F.array(*RULE_PREDICATES)).alias("pred"))


def _write_facts(
    facts: DataFrame, rules: DataFrame, predicates: Table, path: str
) -> None:
    used_preds = predicates.derive(
        predicates.df.join(_explode_rule_predicates(rules), "pred", "left_semi")
    )
    keyed_facts = balanced_join(facts, used_preds.select("pred", "pred_no"), "pred")
    # Unlike a plain repartition, rebalancing splits skewed predicates across several tasks.
    keyed_facts.hint("rebalance", "pred_no").write.partitionBy("pred_no").parquet(path)


def _group_rules(rules: DataFrame, predicates: Table, capacity: int) -> DataFrame:
    """Create a bin per distinct predicate set, then merge bins until no pair fits the capacity."""
    pred_entry = F.when(F.col("pred_no").isNotNull(), F.struct("pred_no", "n_facts"))
    size = F.aggregate("needs.n_facts", F.lit(0).cast("long"), lambda acc, n: acc + n)
    # Each oversized rule gets its own bin, even if another rule has the same predicates.
    bin_key = F.struct(
        "needs", F.when(size > capacity, F.col("rule_id")).alias("loner")
    )
    items = materialize(
        balanced_join(_explode_rule_predicates(rules), predicates, "pred", "left")
        .groupBy("rule_id")
        .agg(F.sort_array(F.collect_set(pred_entry)).alias("needs"))
        .select("rule_id", bin_key.alias("kind"), size.alias("size"))
    )
    initial_bins = store(
        items.groupBy("kind", "size").agg(F.min("rule_id").alias("bin"))
    )
    bins = initial_bins.df.selectExpr(
        "bin", "kind.needs.pred_no AS preds", "kind.needs.n_facts AS sizes", "size"
    )
    assignments = lookup_values(items, initial_bins.select("kind", "bin"), bin="kind")
    assignments = store(assignments.selectExpr("rule_id", "size AS rule_facts", "bin"))

    merged, assignments = _merge_bins(
        initial_bins.derive(bins.where(F.col("size") <= capacity)),
        assignments,
        capacity,
    )
    groups = merged.df.drop("members").union(bins.where(F.col("size") > capacity))
    groups = number_rows(
        groups.selectExpr("bin", "size AS group_facts"), ["bin"], "group_no"
    )
    groups = initial_bins.derive(
        groups.select("bin", F.col("group_no").cast("int"), "group_facts")
    )
    return rules.join(
        balanced_join(assignments.df, groups, "bin").drop("bin"), "rule_id"
    )


def _merge_bins(bins: Table, assignments: Table, capacity: int) -> tuple[Table, Table]:
    """Return the merged bins and the updated rule-to-bin assignments.

    Bins are hashed into blocks, which are paired on a round-robin schedule. Bins only grow, so two
    that could not be merged when their blocks were paired never need rechecking. The schedule
    restarts with fewer blocks whenever the block count can be halved.
    """

    def get_block_count(table: Table) -> int:
        return max(2, 2 ** (table.n_rows // BLOCK_BINS).bit_length())

    n_blocks, round_no = get_block_count(bins), 1
    while round_no < n_blocks:
        block = F.pmod(F.xxhash64("bin"), F.lit(n_blocks))
        paired = bins.df.withColumn("match", F.least(block, block.bitwiseXOR(round_no)))
        merged = store(
            paired.groupBy("match").applyInArrow(
                _make_best_fit_packer(capacity), _PACKED_BIN_SCHEMA
            )
        )
        bin_mapping = merged.derive(
            merged.df.select(F.explode("members"), "bin"), growth=8
        )
        reassigned = translate(
            assignments.df,
            ["bin"],
            bin_mapping,
            missing=lambda oversized_bin: oversized_bin,
        )
        stale_tables = (bins, assignments)
        bins = merged
        assignments = store(reassigned)
        for table in stale_tables:
            table.release()
        round_no = round_no + 1 if get_block_count(bins) == n_blocks else 1
        n_blocks = get_block_count(bins)
    return bins, assignments


def _make_best_fit_packer(capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs items, largest first, into the bin that grows the least.

    A new bin is created only when an item fits in no existing bin, so no two resulting bins can be
    merged within ``capacity``.
    """

    def pack(items: pa.Table) -> pa.Table:
        bins = []
        bin_sizes = np.zeros(len(items), np.int64)
        bins_by_pred = defaultdict(list)
        for item in items.sort_by(
            [("size", "descending"), ("bin", "ascending")]
        ).to_pylist():
            item_preds = dict(zip(item["preds"], item["sizes"]))
            growth = np.full(len(bins) + 1, item["size"])
            for pred, n_facts in item_preds.items():
                growth[bins_by_pred[pred]] -= n_facts
            index = np.where(
                bin_sizes[: len(growth)] + growth <= capacity, growth, capacity + 1
            ).argmin()
            if index == len(bins):
                bins.append(({}, []))
            bin_preds, members = bins[index]
            for pred in item_preds.keys() - bin_preds.keys():
                bins_by_pred[pred].append(index)
            bin_preds.update(item_preds)
            members.append(item["bin"])
            bin_sizes[index] += growth[index]

        int64_list_type = pa.list_(pa.int64())
        return pa.table(
            {
                "bin": [members[0] for _, members in bins],
                "preds": pa.array(
                    [list(bin_preds) for bin_preds, _ in bins], int64_list_type
                ),
                "sizes": pa.array(
                    [list(bin_preds.values()) for bin_preds, _ in bins], int64_list_type
                ),
                "size": bin_sizes[: len(bins)],
                "members": [members for _, members in bins],
            }
        )

    return pack
