"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.plans.joins import lookup_values
from hornwork.plans.scratch import Table, store


def find_min_reachable_nodes(edges_df: DataFrame) -> Table:
    """Return ``(node, root)`` for each node that can reach a smaller node in its component.

    ``edges_df`` is a two-column edge list. In each iteration, every node hooks to its smallest
    neighbour, that hook edge is redirected to the grandparent, and every other edge is redirected
    to the parents of its endpoints (based on Liu and Tarjan, 2019). The edge count never grows,
    path lengths halve, and the loop converges once every component is a star.
    """
    edges = store(
        _orient_edges_to_smaller(
            edges_df.toDF("a", "b").withColumn("moved", F.lit(True))
        )
    )
    while True:
        parents = store(edges.df.groupBy("node").agg(F.min("smaller").alias("root")))
        edges_with_parents = lookup_values(
            edges.df, parents, parent="node", above="smaller"
        )
        is_hook = F.col("smaller") == F.col("parent")
        updated_edges = edges_with_parents.select(
            F.when(is_hook, F.col("node")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("above", "smaller").alias("b"),
            (~is_hook | F.col("above").isNotNull()).alias("moved"),
        )
        previous_edges = edges
        edges = store(
            _orient_edges_to_smaller(updated_edges), n_moved=F.count_if("moved")
        )
        previous_edges.release()
        if not edges.metrics["n_moved"]:
            edges.release()
            return parents
        parents.release()


def _orient_edges_to_smaller(edges_df: DataFrame) -> DataFrame:
    return edges_df.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS smaller", "moved"
    )
