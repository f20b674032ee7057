"""Predefined jobs that run on a directory of corpus tables.

| Table | Columns |
| --- | --- |
| ``documents`` | ``doc_id, text, lang, source, n_chars`` |
| ``labels`` | ``doc_id, quality`` |
| ``benchmark`` | ``item_id, text`` |
| ``pages`` | ``page_id, url`` |
| ``blocked_urls`` (optional) | ``url`` |
| ``embeddings`` | ``vec_id, embedding`` |
| ``conversations`` | ``conv_id, turn, role, text`` |

Operators never modify the session config. Jobs that send text to Python workers limit the Arrow
batch size, unless the session already sets a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.llm import chat, urls
from hornwork.llm.clustering import cluster_vectors
from hornwork.llm.decontamination import find_contamination
from hornwork.llm.importance import HashedNgrams, compute_importance_scores
from hornwork.llm.language import identify_language, train_language_filters
from hornwork.llm.mixing import plan_mix
from hornwork.llm.near_duplicates import find_near_duplicate_components
from hornwork.llm.pivot_index import build_pivot_index, filter_valid_vectors
from hornwork.llm.quality import score_quality, train_neighbour_model
from hornwork.llm.repeated_lines import remove_repeated_lines
from hornwork.llm.search import find_top_inner_products
from hornwork.llm.sharding import assign_hilbert_shards
from hornwork.llm.substrings import remove_repeated_passages
from hornwork.llm.va_file import build_va_file
from hornwork.session import limit_arrow_batches
from hornwork.sources.files import Location

N_SHARDS = 16
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
URL_RULES = [
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return a weight for each of the sorted sources, cycling through 5, 2 and 1."""
    return list(islice(cycle([5, 2, 1]), len(sources)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    limit_arrow_batches(spark)
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each conversation after formatting it for training and parsing it back."""
    return digest_conversations(read_table(spark, data_dir, "conversations"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss text parsed from the output."""
    parsed_df = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = assign_hilbert_shards(docs, SHARD_DIMENSIONS, N_SHARDS, size="n_chars")
    text = F.coalesce("text", F.lit(""))
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    limit_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, n_folds=3)
    model = train_neighbour_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier, and return counts and a digest per document."""
    limit_arrow_batches(spark)
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    limit_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, n_folds=4)
    predictions_df = identify_language(
        docs, train_language_filters(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in a mix sized at 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, source_weights, MIX_SHARE, MIX_MAX_EPOCHS)
    allocations_df = mix.documents()
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules and the optional blocklist."""
    has_blocklist = Location(spark, f"{data_dir}/blocked_urls.parquet").exists()
    blocked_urls = (
        read_table(spark, data_dir, "blocked_urls") if has_blocklist else None
    )
    return classify_pages(read_table(spark, data_dir, "pages"), blocked_urls)


def classify_pages(pages: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Classify each page by its matching rule. If none matches, ``block`` blocklisted URLs."""
    rules_df = urls.create_rules_df(pages.sparkSession, URL_RULES)
    classified_df = urls.classify_urls(
        pages.select("page_id", "url"), rules_df, blocked_urls
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-word windows that occur in the benchmark."""
    limit_arrow_batches(spark)
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th vector, with components quantized to 1/256."""
    vectors = _quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(
        build_pivot_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def benchmark_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by unigram similarity to the benchmark, and importance-sample 10% of them."""
    limit_arrow_batches(spark)
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    unigrams = HashedNgrams(max_words=1, n_buckets=10_000)
    scored_df = compute_importance_scores(
        docs, benchmark, share=0.1, min_words=20, ngrams=unigrams, seed=2024
    )
    return scored_df.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in 10 or more documents, and return counts and a digest per document."""
    docs = read_table(spark, data_dir, "documents")
    deduped_df = remove_repeated_lines(docs, min_documents=10, min_chars=1)
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional vectors, quantized to 1/64, to 16 clusters using 3 iterations."""
    vectors = _quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    index = build_va_file(vectors, n_dimensions=64)
    clustering = cluster_vectors(index, n_clusters=16, n_iterations=3, seed=1)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = F.broadcast(clustering.clusters.withColumn("centroid_sha256", digest))
    return clustering.assignments.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors, then multiply each component by ``scale`` and round down."""
    quantized = F.transform("vector", lambda component: F.floor(scale * component))
    valid_df = filter_valid_vectors(embeddings, "double")
    return valid_df.select(F.col("id").alias("vec_id"), quantized.alias("embedding"))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
