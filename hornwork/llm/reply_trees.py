"""Select conversations from reply trees with iterative self-joins, using only built-in functions.

Each self-join doubles the distance to every message's known ancestor (pointer jumping), so a tree
of depth ``d`` needs about ``log2(d)`` joins. Each row holds one ancestor and two running sums
rather than the message's path or text, and no tree is ever collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.plans.joins import balanced_join, prefilter_by_keys
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import Table, store

_NULL_TURN_ID = 2**63 - 1


def with_turn_ids(turns: DataFrame) -> DataFrame:
    """Derive ``message_id`` from each row's ``turn``. Null turns sort last."""
    return turns.withColumn(
        "message_id", F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_ID))
    )


def build_reply_chains(messages: DataFrame) -> DataFrame:
    """Link each ``(conv_id, message_id)`` to the preceding id in its conversation as its parent."""
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    distinct_df = messages.select("conv_id", "message_id").distinct()
    return distinct_df.withColumns({"parent_id": previous_id, "score": F.lit(0.0)})


def select_best_branches(edges: DataFrame, branches: int = 1) -> Table:
    """Return the messages on each tree's top-ranked root-to-leaf paths.

    ``edges`` has columns ``(conv_id, message_id, parent_id, score)``. A tree's paths are ranked by
    mean message score, then by length (longest first), then by leaf id. The result has columns
    ``(node, branch, branch_score, turn)``, where ``node`` is a :func:`node_key`, ``branch`` ranges
    from 1 to ``branches``, and ``turn`` is zero-based.

    A message whose parent is null or missing is a root. Messages on or below a cycle have no root
    and are dropped, as are messages with a null id. A null score counts as 0, and a null
    ``conv_id`` is treated as a regular tree key. Rows with the same id are deduplicated, taking the
    parent from the highest-scoring row. Other columns are ignored, and empty input produces empty
    output.
    """
    parent_id = F.col("parent_id").cast(edges.schema["message_id"].dataType)
    score_and_parent = F.struct(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
        F.when(parent_id.isNotNull(), node_key(parent_id)).alias("up"),
    )
    levels = _build_ancestor_tables(
        edges.where("message_id IS NOT NULL")
        .groupBy(node_key(F.col("message_id")).alias("node"))
        .agg(F.max(score_and_parent).alias("version"))
        .selectExpr("node", "version.up", "version.total", "1L AS depth")
    )
    sort_order = [F.desc("branch_score"), F.desc("turn"), "node"]
    leaves = store(
        first_rows(
            _find_leaves(levels), ["node.conv_id"], sort_order, branches, "branch"
        )
    )
    best_paths = store(
        _expand_leaf_paths(
            leaves.df.select("node", "branch", "branch_score", "turn"), levels
        )
    )
    for table in (leaves, *levels):
        table.release()
    return best_paths


def node_key(message_id: Column) -> Column:
    """Build a ``(conv_id, message_id)`` struct key, which is null-safe in equality comparisons."""
    return F.struct("conv_id", message_id.alias("message_id"))


def _build_ancestor_tables(edges: DataFrame) -> list[Table]:
    """Build tables where level ``k`` holds each node's ``2**k``-th ancestor and the sums up to it.

    Once a node has passed its root, its ancestor ``up`` is null and its sums cover the whole path,
    so later levels exclude it. If a level resolves no new nodes, only cycles remain.
    """
    levels = [store(edges, n_climbing=F.count("up"))]
    prev_n_unresolved = None
    while (n_unresolved := levels[-1].metrics["n_climbing"]) not in (
        0,
        prev_n_unresolved,
    ):
        unresolved = levels[-1].where("up IS NOT NULL")
        all_nodes = _get_root_path_totals(levels).union(unresolved.df)
        ancestors = all_nodes.selectExpr(
            "node AS up", "struct(up, total, depth) AS far"
        )
        ancestors = levels[0].derive(
            prefilter_by_keys(ancestors, unresolved, ["up"]), growth=2
        )
        next_level = balanced_join(unresolved.df, ancestors, "up", "left").selectExpr(
            "node",
            "far.up",
            "total + coalesce(far.total, 0) AS total",
            "depth + coalesce(far.depth, 0) AS depth",
        )
        levels.append(store(next_level, n_climbing=F.count("up")))
        prev_n_unresolved = n_unresolved
    return levels


def _get_root_path_totals(levels: list[Table]) -> DataFrame:
    level_dfs = (level.df for level in levels)
    return reduce(lambda acc, df: acc.union(df), level_dfs).where("up IS NULL")


def _find_leaves(levels: list[Table]) -> DataFrame:
    """Return the nodes without replies, with their path's mean score and their ``turn`` in it."""
    parents = (
        levels[0]
        .df.where("up IS NOT NULL")
        .selectExpr("up AS node", "true AS has_reply")
    )
    return (
        _get_root_path_totals(levels)
        .unionByName(parents, allowMissingColumns=True)
        .groupBy("node")
        .agg(*[F.max(name).alias(name) for name in ("total", "depth", "has_reply")])
        .where("has_reply IS NULL")
        .selectExpr("node", "total / depth AS branch_score", "depth - 1 AS turn")
    )


def _expand_leaf_paths(leaves: DataFrame, levels: list[Table]) -> DataFrame:
    """Expand each leaf into its full path, halving the gaps between known nodes at each level.

    Each leaf is added at the highest level its depth allows, so the work scales with path length.
    """
    paths = leaves.limit(0)
    for level_idx in reversed(range(len(levels) - 1)):
        current = F.struct("node", "turn")
        ancestor = F.struct(
            F.col("up").alias("node"), (F.col("turn") - 2**level_idx).alias("turn")
        )
        path_nodes = F.when(F.col("up").isNull(), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        # A node appears at most once per selected branch of its tree, so the join is not skewed.
        ancestor_lookup = (
            levels[level_idx].df.where("up IS NOT NULL").select("node", "up")
        )
        paths = (
            paths.union(leaves.where(F.shiftright("turn", level_idx) == 1))
            .join(ancestor_lookup, "node", "left")
            .select("branch", "branch_score", F.inline(path_nodes))
            .select(*leaves.columns)
        )
    return paths.union(leaves.where("turn = 0"))
