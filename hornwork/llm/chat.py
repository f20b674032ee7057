"""Formatting conversations for training, with built-in functions only.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Inside roles and texts ``&`` becomes ``&amp;`` and ``<|`` becomes ``&lt;|``, so that no text can
forge a control string and every text can be read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.llm.reply_trees import (
    select_best_branches,
    node_key,
    build_reply_chains,
    with_turn_ids,
)
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TEXT_ESCAPES = [("&", "&amp;"), ("<|", "&lt;|")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, ("\n", "&#10;")]
_CHUNK_CHARS = 512


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One conversation for each path that :func:`best_branches` chooses, which see for odd trees.

    ``messages`` has ``(conv_id, message_id, parent_id, score, role, text)``, and the result
    ``(conv_id, branch, branch_score, formatted, loss_spans)``. A span has the ``start``, from 0,
    and the ``length`` in code points of one text of the ``trained_roles``.

    A null role or text is written as an empty one, and a long text is written whole. Rows that
    share an id, even repeated ones, are all written, in the order of their roles and texts.
    """
    paths = select_best_branches(messages, branches)
    return _format_paths(
        _join_texts_to_paths(_select_message_texts(messages), paths), trained_roles
    )


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """:func:`format_reply_trees` for ``(conv_id, turn, role, text)``, trees of a single branch."""
    messages = with_turn_ids(turns)
    paths = select_best_branches(build_reply_chains(messages))
    return _format_paths(
        _join_texts_to_chains(_select_message_texts(messages), paths), trained_roles
    )


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of each turn, read back from a formatted conversation."""

    def parse(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            _unescape(parts[0], _ROLE_ESCAPES).alias("role"),
            _unescape(parts[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans.

    Finding a code point in UTF-8 means counting from the start, so each span is cut from the few
    chunks that it touches. That keeps the work linear in the length of the conversation.
    """

    def cut_from(chunks: Column) -> Column:
        def covered(span: Column) -> Column:
            first = F.floor(span["start"] / _CHUNK_CHARS)
            offset = span["start"] % _CHUNK_CHARS
            touched = F.slice(
                chunks, first + 1, F.ceil((offset + span["length"]) / _CHUNK_CHARS)
            )
            text = F.substr(F.array_join(touched, ""), offset + 1, span["length"])
            return _unescape(text, _TEXT_ESCAPES)

        return F.array_join(F.transform(loss_spans, covered), "")

    chunks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    # As the argument of a lambda, the chunks are made once per row instead of once per span.
    return F.transform(F.array(chunks), cut_from)[0]


def _select_message_texts(messages: DataFrame) -> DataFrame:
    return messages.select(
        node_key(F.col("message_id")).alias("node"), "conv_id", "role", "text"
    )


def _join_texts_to_paths(texts: DataFrame, paths: Table) -> DataFrame:
    """Each chosen text with its place, in its path's task. A wide tree is never gathered."""
    return balanced_join(texts, paths, "node").repartition("conv_id", "branch")


def _join_texts_to_chains(texts: DataFrame, paths: Table) -> DataFrame:
    """:func:`_texts_on_paths` for trees that are their own path, in one shuffle at any size.

    Where the places are too many to broadcast, they meet their texts in the path's task.
    """
    if paths.is_small:
        return _join_texts_to_paths(texts, paths)
    place = F.struct("branch", "branch_score", "turn").alias("place")
    return (
        texts.unionByName(
            paths.df.select("node", "node.conv_id", place), allowMissingColumns=True
        )
        .repartition("conv_id")
        .withColumn("own", F.max("place").over(Window.partitionBy("conv_id", "node")))
        .where("place IS NULL")
        .select(*texts.columns, "own.*")
    )


def _format_paths(placed: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    """Make one row of each path, in the task that holds its texts."""
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    bodies = placed.withColumn("body", _escape(F.col("text"), _TEXT_ESCAPES))
    turns = bodies.withColumn("piece", F.concat(header, "body", F.lit(TURN_END)))
    so_far = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("turn", F.asc_nulls_last("role"), F.asc_nulls_last("text"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("end") - len(TURN_END) - F.length("body")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    spans = F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
    pieces = F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"]
    return (
        turns.withColumn("end", F.sum(F.length("piece")).over(so_far))
        .groupBy("conv_id", "branch")
        .agg(
            F.first("branch_score").alias("branch_score"),
            F.array_join(pieces, "").alias("formatted"),
            F.sort_array(spans).alias("loss_spans"),
        )
    )


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text
