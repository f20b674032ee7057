"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from math import floor, log
from zlib import crc32


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def sliding_windows(sequence: Sequence, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    doc_words = words(ascii_lower(text))
    return (
        set(sliding_windows(doc_words, min(len(doc_words), 5))) if doc_words else set()
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def near_duplicates(docs: Sequence[tuple], threshold: str) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if Fraction(n_shared := len(a & b), len(a) + len(b) - n_shared)
        >= Fraction(threshold)
    ]
    roots = components([doc_id for doc_id, _ in docs], edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    ]


def passage_removals(
    docs: Sequence[tuple], width: int
) -> dict[int, tuple[set[int], list[str]]]:
    """Return the removed word positions and the remaining words, keyed by document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        doc_words, removed_positions = words(text), set()
        for start, window in enumerate(sliding_windows(doc_words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        result[doc_id] = removed_positions, [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
    return result


def contamination(
    text: str | None, items: Sequence[tuple], width: int
) -> tuple[int, set, list]:
    """Return the token count, the contaminated token positions and the matched item ids."""
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        length = min(len(item_tokens), width)
        item_ngrams = (
            set(sliding_windows(item_tokens, length)) if item_tokens else set()
        )
        for start, window in enumerate(sliding_windows(tokens, length)):
            if window in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(tokens), matched_positions, sorted(matched_ids - {None})


def top_products(
    vectors: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(result)


def line_removals(
    docs: Sequence[tuple], min_documents: int, min_chars: int
) -> list[tuple]:
    """Return each document's id, line count, dropped line positions and remaining text."""

    def normalize_lines(text: str | None) -> list[str]:
        return [
            ascii_lower(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")
        ]

    doc_frequencies = Counter(
        key for _, text in set(docs) for key in set(normalize_lines(text))
    )
    frequent_lines = {
        key
        for key, n in doc_frequencies.items()
        if n >= min_documents and len(key) >= min_chars
    }
    result = []
    for doc_id, text in docs:
        dropped_positions = [
            pos
            for pos, key in enumerate(normalize_lines(text))
            if key in frequent_lines
        ]
        remaining_lines = [
            line
            for pos, line in enumerate((text or "").split("\n"))
            if pos not in dropped_positions
        ]
        result.append(
            (
                doc_id,
                len(normalize_lines(text)),
                dropped_positions,
                text and "\n".join(remaining_lines),
            )
        )
    return result


def ngram_buckets(text: str | None, max_words: int, n_buckets: int) -> list[int]:
    ngrams = [
        ngram
        for n in range(1, max_words + 1)
        for ngram in sliding_windows(tokenize(text), n)
    ]
    return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def importance(
    docs, target, fraction: str, min_words, max_words, n_buckets, seed
) -> list[tuple]:
    """Return each document's id, word count, feature count, importance weight, score and rank."""
    features = [ngram_buckets(text, max_words, n_buckets) for _, text in docs]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket
        for text in target
        for bucket in ngram_buckets(text, max_words, n_buckets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    scored = []
    for (doc_id, text), doc_features in zip(docs, features):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        hash_key = f"{seed}" if doc_id is None else f"{seed}:{doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + floor(-1000 * log(-log(uniform)))
        scored.append(
            [doc_id, len(tokenize(text)), len(doc_features), weight, score, None]
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is not None, row[0]))
    for rank, row in enumerate(
        eligible[: int(Fraction(fraction) * len(eligible))], start=1
    ):
        row[5] = rank
    return list(map(tuple, scored))


def k_means(
    vectors: Sequence[tuple], k: int, n_iterations: int, seed: int
) -> tuple[list, list]:
    """Return the sorted (id, cluster, squared distance) assignments and the centroids."""

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        squared_distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    shuffled = sorted(
        (sha256(f"{seed}:{vec_id}".encode()).digest(), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for _, vector in shuffled[:k]]
    for _ in range(n_iterations):
        assignments = [
            (find_nearest_centroid(vector)[0], vector) for _, vector in vectors
        ]
        for cluster_id in {cluster for cluster, _ in assignments}:
            members = [
                vector for cluster, vector in assignments if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors),
        centroids,
    )


def character_ngrams(text: str) -> list[str]:
    """Return the 4-grams (bigrams for East Asian text) ending at each letter and after each word."""
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    ngrams = map("".join, sliding_windows(padded, 4))
    return [ngram[2:] if max(ngram[2:]) >= "\u2e80" else ngram for ngram in ngrams]


def language_shares(
    labelled: Sequence[tuple], texts: Sequence[str]
) -> list[dict[str, float]]:
    """Return the fraction of each text's n-grams in each language's exact set of typical n-grams."""
    counts = {lang: Counter() for _, lang in labelled}
    for text, lang in set(labelled):
        counts[lang].update(character_ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def is_typical(ngram: str, lang: str) -> bool:
        frequencies = {
            other_lang: lang_counts[ngram] / totals[other_lang]
            for other_lang, lang_counts in counts.items()
        }
        return frequencies[lang] >= 0.25 * max(frequencies.values())

    profiles = {
        lang: {ngram for ngram in lang_counts if is_typical(ngram, lang)}
        for lang, lang_counts in counts.items()
    }
    return [
        {
            lang: sum(ngram in profile for ngram in ngrams) / len(ngrams)
            for lang, profile in profiles.items()
        }
        for ngrams in map(character_ngrams, texts)
    ]


def parse_url(url: str | None) -> tuple[str, str, str]:
    """Return the host, path and canonical form of a URL."""
    address, _, query = (url or "").partition("://")[2].partition("#")[0].partition("?")
    host, slash, rest = address.partition("/")
    canonical_host = ascii_lower(host).rpartition("@")[2].removeprefix("www.")
    canonical_host = (
        canonical_host.rpartition(":")[0]
        if canonical_host.endswith((":80", ":443"))
        else canonical_host
    )
    param_names = {param: param.partition("=")[0].lower() for param in query.split("&")}
    tracking_params = {
        p
        for p in param_names
        if re.fullmatch("utm_.*|fbclid|gclid|msclkid|ref", param_names[p])
    }
    canonical_query = "&".join(
        sorted(p for p in query.split("&") if p and p not in tracking_params)
    )
    canonical = (
        canonical_host.rstrip(".")
        + (slash + rest).rstrip("/")
        + f"?{canonical_query}" * bool(canonical_query)
    )
    return ascii_lower(host), slash + rest, canonical


def url_verdicts(
    urls: Sequence, rules: Sequence[tuple], blocked_urls: Sequence
) -> list[tuple]:
    """Return each URL with its host, path, matching rule, blocklist flag and verdict."""
    blocklist = {parse_url(url)[2] for url in blocked_urls} - {""}
    result = []
    for url in urls:
        host, path, canonical = parse_url(url)
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        fallback = ("block" if canonical in blocklist else "allow", None)
        *_, verdict, rule = max(matching_rules, default=fallback)
        result.append((url, host, path, rule, canonical in blocklist, verdict))
    return result


def golden_ratio_schedule(n_blocks: Sequence[int], step: int) -> list[tuple[int, int]]:
    """Return the source and block index assigned to each slot."""
    block_sources = [
        source for source, count in enumerate(n_blocks) for _ in range(count)
    ]
    next_block, result = Counter(), []
    for slot in range(len(block_sources)):
        source = block_sources[slot * step % len(block_sources)]
        result.append((source, next_block[source]))
        next_block[source] += 1
    return result


def covered_positions(spans) -> set[int]:
    """Return the positions in half-open spans, which must be sorted, disjoint and non-adjacent."""
    assert all(span[1] < next_span[0] for span, next_span in zip(spans, spans[1:]))
    return {pos for start, end in spans for pos in range(start, end)}
