"""Remove boilerplate lines shared by many documents, such as menus and licence notices.

Only built-in functions are used. Lines are counted by hash, so shuffle size does not depend on line
length, and a hot line, such as one in a third of the corpus, is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.llm.expressions import ascii_lower, document_key, split_lines, wide_hash
from hornwork.llm.findings import with_findings
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table, store

_WHITESPACE = " \t\n\v\f\r"
_OUTPUT_COLUMNS = ["n_lines", "n_dropped", "dropped", "kept_text"]


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped``, ``dropped`` and ``kept_text`` to rows of ``(doc_id, text)``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. If a normalized line has
    at least ``min_chars`` code points and appears in at least ``min_documents`` documents, every
    occurrence is removed. ``dropped`` lists the zero-based positions of the removed lines, and
    ``kept_text`` holds the remaining lines, unchanged and in order.

    A null or empty text counts as one empty line, and a null text stays null. Long texts are not
    truncated. A line repeated within a document counts once. Exact duplicate rows count as one
    document and all get the same result; different texts with the same id, or a null id, are
    separate documents. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """
    keyed_df = docs.drop(*_OUTPUT_COLUMNS).select(
        document_key().alias("doc"), F.struct("*").alias("row")
    )
    annotated_df = with_findings(
        keyed_df, _find_dropped_positions(docs, min_documents, min_chars), "doc"
    )
    text = F.col("row.text")
    dropped = F.coalesce("dropped", F.array())
    has_dropped_lines = text.isNotNull() & F.col("dropped").isNotNull()
    return annotated_df.select(
        "row.*",
        F.size(split_lines(text)).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
        dropped.alias("dropped"),
        F.when(has_dropped_lines, _drop_lines_at(text, dropped))
        .otherwise(text)
        .alias("kept_text"),
    )


def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> Table:
    """Return ``(doc, dropped)`` for documents with at least one line to remove."""
    occurrences = store(_hash_lines(docs, min_chars))
    doc_counts = occurrences.df.groupBy("line").agg(
        F.count_distinct("doc").alias("n_documents")
    )
    frequent_lines = store(
        doc_counts.where(F.col("n_documents") >= min_documents).select("line")
    )
    positions = store(
        balanced_join(occurrences.df, frequent_lines, "line", "left_semi")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    occurrences.release()
    frequent_lines.release()
    return positions


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each normalized line of at least ``min_chars`` and return ``(doc, position, line)``."""
    texts_df = docs.select(document_key().alias("doc"), "text")
    lines_df = texts_df.select(
        "doc", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    eligible_df = trimmed_df.where(
        F.length(F.left("line", F.lit(min_chars))) == min_chars
    )
    return eligible_df.withColumn("line", wide_hash(ascii_lower(F.col("line"))))


def _drop_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text``, in time linear in the size of both."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once per row, not once per line.
    return F.transform(F.array(split_lines(text)), join_remaining_lines)[0]
