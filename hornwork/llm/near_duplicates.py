"""Near-duplicate detection with HyperMinHash.

1. A single pass over the texts sketches each document's shingles. Identical sets are linked by
   digest and deduplicated to one representative document.
2. Documents that match on a band of registers share an LSH bucket. They are merged into candidate
   groups unless their collision-corrected Jaccard estimate is clearly below the threshold. An
   oversized bucket is merged as a whole, and its estimates are deferred until the next step has
   selected the pairs to compare.
3. Each candidate's full shingle set is shuffled to its group, where links are verified exactly.

Candidate pairs are never enumerated; see :mod:`hornwork.llm.linking`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hornwork.llm import hyperminhash
from hornwork.llm.components import find_min_reachable_nodes
from hornwork.llm.findings import with_findings
from hornwork.llm.kernels import (
    to_list_array,
    run_start_mask,
    expand_run_lengths,
    with_text_columns,
)
from hornwork.llm.linking import SetLinker, link_tiles
from hornwork.llm.words import CASE_FOLDED, rabin_karp, scramble, split_words
from hornwork.plans.joins import lookup_values, balanced_join
from hornwork.plans.scratch import Table, materialize, store

# A pair remains a candidate unless its estimate is this many standard errors below the threshold.
_TOLERATED_STD_ERRORS = 5
# Each document is in dozens of buckets, so comparing within a bucket only pays off for small ones.
_BUCKETS_PER_BLOCK = 8
_SKETCH_DTYPE = np.dtype(
    [("size", "<i8"), ("registers", "<u2", hyperminhash.N_BUCKETS)]
)


def find_near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Words are delimited by ASCII whitespace, with A-Z lower-cased. Two documents are linked if the
    Jaccard similarity of their sets of 64-bit shingle hashes is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    LSH banding misses a pair at the threshold with probability at most ``miss_rate``, and more
    similar pairs far less often. ``block_rows`` controls task size and does not affect the result.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null or
    blank texts have no shingles and are never linked. Rows with a null id are never linked either,
    and are kept with a null component. Rows that share an id form one document with the links of
    all their texts, and each distinct text is compared once. Other columns are ignored. Empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    node = F.col("doc_id").cast("long")
    # Key candidates by a hash of id and text, so different texts with the same id stay separate.
    texts = docs.select(
        node.alias("node"), "text", F.xxhash64(node, "text").alias("key")
    )
    kernel = partial(
        _sketch_texts,
        shingle_words,
        hyperminhash.choose_band_width(threshold, miss_rate),
    )
    schema = "n_shingles long, digest binary, payload binary, bands array<long>"
    sketches = materialize(with_text_columns(texts, kernel, schema).drop("text"))

    linkable = _with_canonical_node(
        sketches.where("node IS NOT NULL AND n_shingles > 0")
    )
    # If one extra shingle puts a set below the threshold, it can only match exact duplicates.
    can_match_inexactly = (
        F.col("n_shingles") * (exact_threshold.denominator - exact_threshold.numerator)
        >= exact_threshold.numerator
    )
    representatives = linkable.where(
        (F.col("node") == F.col("first_copy")) & can_match_inexactly
    )
    [has_duplicate_ids] = sketches.agg(
        F.count_distinct("node") < F.count("node")
    ).first()

    def deduplicate(df: DataFrame) -> DataFrame:
        return materialize(df.distinct()) if has_duplicate_ids else df

    keyed_sketches = deduplicate(
        representatives.selectExpr("key AS node", "payload", "bands")
    )
    candidates = balanced_join(
        texts,
        _find_candidate_groups(keyed_sketches, exact_threshold, block_rows),
        "key",
    )

    kernel = partial(_serialize_shingle_sets, shingle_words)
    shingle_sets = deduplicate(
        with_text_columns(candidates, kernel, "payload binary").drop("text", "key")
    )
    linker = SetLinker(
        exact_threshold, partial(_exact_matcher, exact_threshold), block_rows
    )
    roots = linker.components(
        shingle_sets, known_links=linkable.select("node", "first_copy")
    )
    return lookup_values(
        sketches.select("node", "n_shingles"), roots, root="node"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_components` keeps, with all their columns.

    If multiple rows share an id, only the one whose text sorts first is kept.
    """
    doc_status = (
        find_near_duplicate_components(docs, threshold)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.every("kept").alias("kept"), F.count("*").alias("n_rows"))
    )
    flagged_ids = store(
        doc_status.where("NOT kept OR n_rows > 1"), n_repeated=F.count_if("kept")
    )
    packed_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    joined = with_findings(packed_df, flagged_ids, "doc_id")
    unflagged_rows = joined.where("kept IS NULL").select("row.*")
    if not flagged_ids.metrics["n_repeated"]:
        return unflagged_rows
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", F.to_json("row"))
    )
    first_rows = joined.where("kept").withColumn("rank", rank).where("rank = 1")
    return unflagged_rows.union(first_rows.select("row.*"))


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, CASE_FOLDED)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, positions = expand_run_lengths(n_shingles)
    starts = words.first[text_indices] + positions
    hashes = scramble(rabin_karp(words.hashes(), starts, starts + widths[text_indices]))
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(n_shingles)[:-1]))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def _with_canonical_node(sketches: DataFrame) -> DataFrame:
    """Add ``first_copy``, the smallest node with an identical shingle set."""
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(F.min("node").alias("first_copy"), F.max("node").alias("last_copy"))
        .where("first_copy < last_copy")
    )
    joined = balanced_join(
        sketches, store(duplicate_digests.drop("last_copy")), "digest", "left"
    )
    return joined.withColumn("first_copy", F.coalesce("first_copy", "node"))


def _find_candidate_groups(
    sketches: DataFrame, threshold: Fraction, block_rows: int
) -> Table:
    """Cluster the nodes (hash keys) into ``(key, group)`` rows, with no links across groups."""
    bands = sketches.select("node", F.explode("bands").alias("band"))
    is_oversized = F.count("*") > block_rows / _BUCKETS_PER_BLOCK
    # Similar documents share many bands. Keying a bucket by its members avoids repeat comparisons.
    bucket_id = F.when(is_oversized, F.min("node")).otherwise(F.bit_xor("node"))
    buckets = bands.groupBy("band").agg(
        bucket_id.alias("tile"),
        is_oversized.alias("is_crowded"),
        F.count("*").alias("n_members"),
    )
    shared_buckets = store(buckets.where("n_members > 1").drop("n_members"))
    memberships = store(
        balanced_join(bands, shared_buckets, "band").drop("band").distinct()
    )
    payloads = sketches.select("node", "payload", F.lit(True).alias("seeks"))
    tile_members = balanced_join(payloads, memberships.where("NOT is_crowded"), "node")
    estimated_links = link_tiles(tile_members, partial(_estimating_matcher, threshold))
    unchecked_links = memberships.df.where("is_crowded").select("node", "tile")
    roots = find_min_reachable_nodes(estimated_links.union(unchecked_links))
    all_nodes = roots.df.union(roots.df.select("root", "root").distinct())
    candidate_groups = store(all_nodes.toDF("key", "group"))
    for table in (shared_buckets, memberships, roots):
        table.release()
    return candidate_groups


def _build_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    sketches = np.empty(len(shingle_sets), _SKETCH_DTYPE)
    sketches["size"] = [len(shingles) for shingles in shingle_sets]
    sketches["registers"] = hyperminhash.sketch(shingle_sets)
    return sketches


def _sketch_texts(shingle_words: int, band_width: int, texts: Sequence[bytes]) -> tuple:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sketches = _build_sketches(shingle_sets)
    bands = hyperminhash.compute_band_keys(sketches["registers"], band_width)
    return (
        sketches["size"].tolist(),
        [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
        [sketch.tobytes() for sketch in sketches],
        to_list_array(bands.ravel(), np.arange(0, bands.size, bands.shape[1])),
    )


def _serialize_shingle_sets(shingle_words: int, texts: Sequence[bytes]) -> tuple:
    return (
        [shingles.tobytes() for shingles in compute_shingle_sets(texts, shingle_words)],
    )


def _estimating_matcher(threshold: Fraction, payloads: Sequence[bytes]) -> Callable:
    sketches = np.frombuffer(b"".join(payloads), _SKETCH_DTYPE)
    sizes = sketches["size"]
    registers = sketches["registers"]
    zero_count_probs = hyperminhash.zero_count_probabilities(sizes)
    # Add one register of margin, because the error distribution is skewed for thresholds near 1.
    margin = (
        _TOLERATED_STD_ERRORS
        * sqrt(threshold * (1 - threshold) * hyperminhash.N_BUCKETS)
        + 1
    )
    min_estimate = float(threshold) - margin / hyperminhash.N_BUCKETS

    def is_candidate(index: int, others: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(
            registers[index],
            registers[others],
            zero_count_probs[index],
            zero_count_probs[others],
        )
        pair_sizes = sizes[index], sizes[others]
        return (estimates >= min_estimate) & _meets_threshold(
            np.minimum(*pair_sizes), np.maximum(*pair_sizes), threshold
        )

    return is_candidate


def _exact_matcher(threshold: Fraction, payloads: Sequence[bytes]) -> Callable:
    shingle_sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
    sketches = _build_sketches(shingle_sets)
    bitsets = _build_shared_hash_bitsets(shingle_sets)
    sizes = sketches["size"]
    is_candidate = _estimating_matcher(threshold, [sketches.tobytes()])

    def is_similar(index: int, others: np.ndarray) -> np.ndarray:
        mask = is_candidate(index, others)
        others = others[mask]
        n_shared = np.bitwise_count(bitsets[index] & bitsets[others]).sum(
            axis=1, dtype=int
        )
        mask[mask] = _meets_threshold(
            n_shared, sizes[index] + sizes[others] - n_shared, threshold
        )
        return mask

    return is_similar


def _build_shared_hash_bitsets(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per hash found in two or more sets."""
    _, hash_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    set_indices, _ = expand_run_lengths(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    is_shared = counts[hash_ids] > 1
    n_words = np.count_nonzero(counts > 1) // 64 + 1
    bit_positions = (set_indices * n_words * 64 + np.cumsum(counts > 1)[hash_ids])[
        is_shared
    ]
    bitsets = np.zeros(len(shingle_sets) * n_words, np.uint64)
    np.add.at(
        bitsets,
        bit_positions // 64,
        np.uint64(1) << (bit_positions % 64).view(np.uint64),
    )
    return bitsets.reshape(len(shingle_sets), n_words)


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator
