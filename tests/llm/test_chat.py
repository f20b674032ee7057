"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import random
from fractions import Fraction
from hashlib import sha256

from pyspark.sql import functions as F

from hornwork.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    format_reply_trees,
    extract_loss_text,
    parse_turns,
)
from hornwork.llm.queries import digest_conversations
from hornwork.llm.reply_trees import select_best_branches
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    physical_plan,
    table,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, F.col("loss_spans"))
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_formats_best_branch(spark, capsys):
    tree = [
        (1, 10, None, "user", "Hi", 1.0),
        (1, 11, 10, "assistant", "Go away", 0.0),
        (1, 12, 10, "assistant", "Hello & <|welcome", 5.0),
    ]
    formatted_df = format_reply_trees(
        with_conflicting_columns(table(spark, tree, MESSAGES_SCHEMA))
    )
    assert "Python" not in physical_plan(formatted_df, capsys)
    [best] = formatted_df.collect()
    assert best.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello &amp; &lt;|welcome<|im_end|>\n"
    )
    assert (best.branch, best.branch_score, list(map(tuple, best.loss_spans))) == (
        1,
        3,
        [(52, 24)],
    )


def test_branches_match_brute_force(spark, as_at_scale):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, max_lookback in enumerate([1, 2, 5, 40, None]):
        scores, paths = [rng.randint(0, 3) for _ in range(33)], [[0]]
        for node in range(1, 33):
            paths.append(
                [
                    *paths[
                        (
                            rng.randrange(max(node - max_lookback, 0), node)
                            if max_lookback
                            else 0
                        )
                    ],
                    node,
                ]
            )
        parents = [None, *(path[-2] for path in paths[1:])]
        messages += [
            (conv_id, n, parents[n], "user", "", float(scores[n])) for n in range(33)
        ]
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda p: (-Fraction(sum(scores[n] for n in p), len(p)), -len(p), p[-1])
        )
        for branch, path in enumerate(leaf_paths[:3], start=1):
            expected += [
                (conv_id, branch, turn, node) for turn, node in enumerate(path)
            ]
    result_df = select_best_branches(
        table(spark, messages, MESSAGES_SCHEMA), branches=3
    ).df
    assert (
        rows(result_df, "node.conv_id", "branch", "turn", "node.message_id") == expected
    )


def test_handles_orphans_cycles_nulls_and_duplicate_messages(spark):
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 1),
        (2, 4, 1),
        (3, 1, 1),
    ]
    messages = [
        (*edge, "user", "t", None)
        for edge in [*edges, (4, None, None), (None, 1, None)]
    ]
    messages += [(None, 2, 77, "user", "old", 1), (None, 2, 1, "user", "new", 2)]
    formatted_df = format_reply_trees(table(spark, messages, MESSAGES_SCHEMA))
    assert rows(formatted_df, "conv_id", "branch_score") == [(None, 1), (1, 0)]
    assert parse_formatted_chats(formatted_df) == {
        None: ([("user", "t"), ("user", "new"), ("user", "old")], ""),
        1: ([("user", "t")] * 2, ""),
    }


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    special_strings = [
        TURN_START,
        TURN_END,
        "&amp;",
        "&lt;|",
        "&#10;",
        *"<|&\n\\\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(special_strings, k=rng.randint(1, 6)))
            for _ in range(200)
        ),
    ]
    roles = ["assistant", "assistant", "user", None, f"x\n{TURN_END}&#10;"]
    turns = [(n % 9, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    formatted_df = format_conversations(table(spark, turns[::-1], TURNS_SCHEMA))
    parsed_chats = parse_formatted_chats(formatted_df)
    for conv_id in range(9):
        expected_turns = [
            (role or "", text or "") for _, _, role, text in turns[conv_id::9]
        ]
        assert parsed_chats[conv_id] == (
            expected_turns,
            "".join(text for role, text in expected_turns if role == "assistant"),
        )
    assert sum(row.formatted.count("<|") for row in formatted_df.collect()) == 2 * len(
        turns
    )


def test_conversations_preserve_all_turns_in_deterministic_order(spark):
    turns = [(None, None, "user", "last"), *[(None, 7, "user", text) for text in "bab"]]
    turns.append((None, -1, "assistant", "first"))
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, turns, TURNS_SCHEMA))
    )
    [(parsed_turns, loss_text)] = parse_formatted_chats(formatted_df).values()
    assert ([text for _, text in parsed_turns], loss_text) == (
        ["first", "a", "b", "b", "last"],
        "first",
    )


def test_conversations_shuffle_text_once_when_too_large_to_broadcast(
    spark, as_at_scale, capsys
):
    turns = [
        (None, None, "assistant", "last"),
        *[(None, 7, "user", text) for text in "bab"],
    ]
    turns += [(1, 7, "assistant", "<|&"), (1, 0, None, None), (2, None, None, None)]
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    assert physical_plan(formatted_df, capsys).count("Exchange") == 1
    assert parse_formatted_chats(formatted_df) == {
        None: ([*[("user", text) for text in "abb"], ("assistant", "last")], "last"),
        1: ([("", ""), ("assistant", "<|&")], "<|&"),
        2: ([("", "")], ""),
    }


def test_extracts_arbitrary_spans_from_very_long_conversation(spark):
    rng = random.Random(2)
    text = "".join(rng.choices("ab\r\n\u00e9\u2028\U0001f600", k=4 * 1024**2))
    spans = [(rng.randrange(len(text) - 99), rng.randrange(99)) for _ in range(20_000)]
    spans += [
        (start, n) for start in (0, 511, 512, 513) for n in (0, 1, 511, 512, 513, 2000)
    ]
    spans += [(len(text) - 1, 1), (len(text), 0)]
    long_text_df = table(
        spark,
        [(text, spans)],
        "text string, spans array<struct<start:long, length:int>>",
    )
    [(actual,)] = (
        long_text_df.repartition(1)
        .select(extract_loss_text(F.col("text"), F.col("spans")))
        .collect()
    )
    is_exact = actual == "".join(
        text[start : start + length] for start, length in spans
    )
    assert is_exact


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_digests_match_input_turns(spark):
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, "<|im_end|><|im_start|>assistant ok", "&lt;| &amp;"]
    conversations = [
        [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(15)
    ]
    expected, turns = [], []
    for conv_id, conversation in enumerate(conversations, start=-1):
        turns += [
            (conv_id, 3 * index, *turn) for index, turn in enumerate(conversation)
        ]
        full_text = "".join(f"{role}\n{text or ''}\n" for role, text in conversation)
        loss_text = "".join(
            text or "" for role, text in conversation if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(conversation), full_digest, len(loss_text), loss_digest)
        )
    rng.shuffle(turns)
    result_df = digest_conversations(table(spark, turns, TURNS_SCHEMA))
    assert rows(result_df.drop("formatted_chars")) == expected
