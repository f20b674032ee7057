"""Lossless prefix filtering for set similarity joins (Xiao et al., 2008).

If all sets in a group use the same token order, any two with Jaccard similarity at least ``t``
share a token among the first ``n - ceil(t * n) + 1`` of each. Tokens are sorted rarest first, so
boilerplate seldom appears in these prefixes. When it does, its late position limits the remaining
overlap. That gives ``reach``: the maximum size of a matching set whose first shared token is there.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.kernels import unpack_binary_values, expand_run_lengths
from hornwork.plans.joins import balanced_join, pairing_join
from hornwork.plans.scratch import Table, store

_ENTRY_SCHEMA = "block long, member long, node long, token long, size long, reach long"


def build_prefix_entries(members: DataFrame, threshold: Fraction) -> Table:
    """Return ``(token, block, member, node, size, reach, leader)`` for each candidate prefix token.

    ``members`` has columns ``(group, block, member, node, payload)``, where the payload holds a
    set's sorted 64-bit hashes and each block belongs to one group. Token frequencies cover the
    whole group but are pre-aggregated by block, so a token common to all members is shuffled only
    once per block. A token's ``leader`` is the ``(member, size)`` with the largest
    ``reach - size`` for that token.
    """
    blocks = members.select("group", "block", "member", "node", "payload").groupBy(
        "block"
    )

    def count_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(_flatten_tokens(block)[0], return_counts=True)
        block_ids = pa.repeat(block["block"][0], len(tokens))
        return pa.table({"block": block_ids, "token": tokens, "n": counts})

    def extract_block_prefixes(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _extract_prefixes(block, counts.sort_by("token"), threshold)

    block_counts = store(
        blocks.applyInArrow(count_tokens, "block long, token long, n long")
    )
    total_counts = store(
        block_counts.df.groupBy("token")
        .agg(F.sum("n").alias("total"))
        .where("total > 1")
    )
    shared_tokens = balanced_join(
        block_counts.df.drop("n"), total_counts, "token"
    ).groupBy("block")
    prefixes = store(
        blocks.cogroup(shared_tokens).applyInArrow(
            extract_block_prefixes, _ENTRY_SCHEMA
        )
    )
    candidates = store(_filter_candidate_entries(prefixes.df))
    for table in (block_counts, total_counts, prefixes):
        table.release()
    return candidates


def find_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Return ``(member, size, block)`` for blocks that may contain a match with a higher ``rank``.

    ``entries`` is the stored output of :func:`build_prefix_entries` plus a ``rank`` column. The
    other side of the join is aggregated by token and block, so member pairs are never enumerated.
    """
    rank_bounds = entries.groupBy("token").agg(
        F.min("rank").alias("low"), F.max("rank").alias("top")
    )
    multi_rank_df = balanced_join(
        entries, store(rank_bounds.where("low < top")), "token"
    )
    block_stats = multi_rank_df.groupBy(
        "token", "block", F.expr("reach >= size AS is_roomy")
    ).agg(
        F.max("rank").alias("best"),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
    )
    # The smaller set in a match has reach >= size, so skip pairs where both have reach < size.
    join_flag = F.expr(
        "explode(if(reach >= size, array(true, false), array(true))) AS is_roomy"
    )
    lower_rank_df = multi_rank_df.where("rank < top")
    probe_df = lower_rank_df.select(
        "token", "member", "size", "reach", "rank", join_flag
    )
    return (
        pairing_join(probe_df, store(block_stats), ["token", "is_roomy"])
        .where("rank < best AND least <= reach AND size <= most")
        .select("member", "size", "block")
    )


def _flatten_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all sets, salted by group, and the size of each set."""
    hashes, offsets = unpack_binary_values(block["payload"].combine_chunks(), np.int64)
    return hashes ^ block["group"][0].as_py(), np.diff(offsets)


def _extract_prefixes(
    block: pa.Table, shared_tokens: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the tokens in each set's prefix that also occur in another set."""
    tokens, sizes = _flatten_tokens(block)
    lookup_tokens, totals = (
        np.append(shared_tokens[name].to_numpy(), 0) for name in ("token", "total")
    )
    lookup_idx = np.searchsorted(lookup_tokens[:-1], tokens)
    counts = np.where(lookup_tokens[lookup_idx] == tokens, totals[lookup_idx], 0)

    row_idx, position = expand_run_lengths(sizes)
    frequency_order = np.lexsort((counts, row_idx))
    last_position = np.array([size - ceil(threshold * size) for size in sizes.tolist()])
    prefix_idx = np.flatnonzero(
        (position <= last_position[row_idx]) & (counts[frequency_order] > 0)
    )
    size = sizes[row_idx[prefix_idx]]
    max_overlap = size - position[prefix_idx]
    reach = (
        max_overlap + max_overlap * threshold.denominator // threshold.numerator - size
    )
    id_columns = {
        name: block[name].take(row_idx[prefix_idx])
        for name in ("block", "member", "node")
    }
    return pa.table(
        id_columns
        | {"token": tokens[frequency_order[prefix_idx]], "size": size, "reach": reach}
    )


def _filter_candidate_entries(prefixes: DataFrame) -> DataFrame:
    """Keep entries whose size and reach are within their token's bounds, and add its leader."""
    slack = (F.col("reach") - F.col("size")).alias("spare")
    token_stats = prefixes.groupBy("token").agg(
        F.count("*").alias("n_entries"),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
        F.max(F.struct(slack, "member", "size")).alias("leader"),
    )
    candidate_tokens = store(token_stats.where("n_entries > 1 AND leader.spare >= 0"))
    candidates_df = balanced_join(prefixes, candidate_tokens, "token").where(
        "least <= reach AND size <= most"
    )
    return candidates_df.drop("n_entries", "least", "most")
