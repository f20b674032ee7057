"""Connected components of similar sets in groups of any size, without enumerating pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.llm.components import find_min_reachable_nodes
from hornwork.llm.kernels import map_batches
from hornwork.llm.prefix_filter import find_candidate_blocks, build_prefix_entries
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.scratch import Table, materialize, store
from hornwork.settings import shuffle_partitions

# Takes a tile's payloads and returns a function that maps a member index and an array of
# candidate indices to a boolean mask of the candidates similar to that member.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Sets with more hashes count as multiple members, which also bounds a block's size in bytes.
_HASHES_PER_MEMBER = 2048
_OUTPUT_ROWS = 10_000
_TILE_MEMBER_COLUMNS = ["tile", "node", "seeks", "payload"]


@dataclass(frozen=True)
class SetLinker:
    """Finds connected components of sets with a Jaccard similarity of at least ``threshold``.

    A task holds one tile of at most two blocks, each of about ``block_rows`` members. A group that
    fits in one block is a single tile. For larger groups, :mod:`hornwork.llm.prefix_filter` selects
    the candidates to compare:

    1. Members with no token on which they could match are pruned. This removes all pages generated
       from one template.
    2. Each token's leader probes the blocks that contain the token. This connects every cluster of
       near duplicates in linear time.
    3. If a token still spans multiple components, the members of the smaller ones probe the blocks
       that contain it, so no link is missed.
    """

    threshold: Fraction
    matcher: Matcher
    block_rows: int

    def components(self, sets: DataFrame, known_links: DataFrame) -> Table:
        """Return ``(node, root)`` for each node connected to a smaller one by known or new links.

        ``sets`` has distinct rows of ``group``, ``node`` and ``payload`` (the set's sorted 64-bit
        hashes). Sets are compared only within a group, and a node may have any number of sets.
        """
        set_size = F.expr("length(payload) div 8")
        members = store(
            sets.withColumns(
                {"member": F.xxhash64("node", "payload"), "size": set_size}
            )
        )
        block_counts = members.df.groupBy("group").agg(
            self._n_blocks().alias("n_blocks")
        )
        large_groups = store(block_counts.where("n_blocks > 1"))
        small_group_df = balanced_join(members.df, large_groups, "group", "left_anti")
        tiles = small_group_df.withColumns(
            {"tile": F.col("group"), "seeks": F.lit(True)}
        ).select(*_TILE_MEMBER_COLUMNS)
        if large_groups.n_rows:
            block_id = F.xxhash64("group", F.pmod("member", "n_blocks"))
            large_group_df = balanced_join(
                members.df, large_groups, "group"
            ).withColumn("block", block_id)
            roots = self._with_large_groups(large_group_df, tiles, known_links)
        else:
            roots = find_min_reachable_nodes(
                link_tiles(tiles, self.matcher).union(known_links)
            )
        members.release()
        return roots

    def _with_large_groups(
        self, members: DataFrame, tiles: DataFrame, known_links: DataFrame
    ) -> Table:
        entries = build_prefix_entries(members, self.threshold)
        block_members = materialize(entries.df.select("member", "block").distinct())
        leaders = store(
            entries.df.select("leader.member", "leader.size", "block").distinct()
        )
        # Block members probe too: one at the edge of a cluster may match only its non-leaders.
        leader_tiles = self._seated(members, block_members, leaders).withColumn(
            "seeks", F.lit(True)
        )
        roots = find_min_reachable_nodes(
            link_tiles(tiles.union(leader_tiles), self.matcher).union(known_links)
        )
        if entries.n_rows:
            remaining_probes = store(
                find_candidate_blocks(
                    _with_component_rank(entries.df, roots)
                ).distinct()
            )
            if remaining_probes.n_rows:
                extra_links = link_tiles(
                    self._seated(members, block_members, remaining_probes), self.matcher
                )
                roots = find_min_reachable_nodes(extra_links.union(roots.df))
        entries.release()
        return roots

    def _seated(
        self, members: DataFrame, block_members: DataFrame, probes: Table
    ) -> DataFrame:
        """Build tiles pairing a block's members with block-sized shards of its probes.

        ``seeks`` is true for the probe rows.
        """
        shard_counts = store(
            probes.df.groupBy("block").agg(self._n_blocks().alias("n_shifts"))
        )
        probe_df = probes.df.select("member", "block", F.lit(True).alias("seeks"))
        shard_ids = F.expr(
            "if(seeks, array(pmod(member, n_shifts)), sequence(0, n_shifts - 1))"
        )
        tile_assignments = store(
            balanced_join(
                probe_df.union(block_members.select("*", F.lit(False))),
                shard_counts,
                "block",
            )
            .withColumn("shift", F.explode(shard_ids))
            .select("member", "seeks", F.xxhash64("block", "shift").alias("tile"))
        )
        payloads = members.select("member", "node", "payload")
        return balanced_join(payloads, tile_assignments, "member").select(
            *_TILE_MEMBER_COLUMNS
        )

    def _n_blocks(self) -> Column:
        total_weight = F.sum(F.greatest("size", F.lit(_HASHES_PER_MEMBER)))
        return F.ceil(total_weight / (_HASHES_PER_MEMBER * self.block_rows))


def link_tiles(seats: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(node, root)`` for each member connected to a smaller node within its tile.

    ``seats`` has one ``(tile, node, seeks, payload)`` row per tile member, where ``seeks`` marks
    the probes. Each tile must fit in a single task.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        links, n_members = [], 0
        for _, tile_rows in groupby(rows, key=itemgetter(0)):
            _, nodes, seeks, payloads = zip(*tile_rows)
            nodes = np.array(nodes)
            roots = _flood_fill_components(nodes, np.array(seeks), matcher(payloads))
            links.append(np.stack([nodes, roots])[:, nodes != roots])
            n_members += len(nodes)
            if n_members >= _OUTPUT_ROWS:
                yield np.hstack(links)
                links, n_members = [], 0
        if links:
            yield np.hstack(links)

    tiles = seats.select(*_TILE_MEMBER_COLUMNS).repartition(
        shuffle_partitions(seats.sparkSession), "tile"
    )
    return map_batches(
        tiles.sortWithinPartitions("tile"), link_partition, "node long, root long"
    )


def _with_component_rank(entries: DataFrame, roots: Table) -> DataFrame:
    """Add a ``rank`` struct that identifies each entry's component and sorts by component size."""
    component_sizes = store(roots.df.groupBy("root").count())
    component_id = F.coalesce("root", "node")
    sized = lookup_values(
        lookup_values(entries.drop("leader"), roots, root="node"),
        component_sizes,
        n_linked=component_id,
    )
    rank = F.struct(
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"), component_id.alias("root")
    )
    return materialize(sized.withColumn("rank", rank).drop("root", "n_linked"))


def _flood_fill_components(
    nodes: np.ndarray,
    seeks: np.ndarray,
    is_similar: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the smallest node in each member's component, using breadth-first search.

    A pair is compared only if it is not yet connected and includes a probe (marked in ``seeks``).
    """
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for seed in np.flatnonzero(seeks):
        if not unvisited[seed]:
            continue
        unvisited[seed] = False
        component = [seed]
        for member in component:
            candidates = np.flatnonzero(
                unvisited if seeks[member] else unvisited & seeks
            )
            if len(candidates):
                neighbors = candidates[is_similar(member, candidates)]
                unvisited[neighbors] = False
                component.extend(neighbors)
        roots[component] = nodes[component].min()
    return roots
