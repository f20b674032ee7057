"""Tests for removing lines repeated across many documents, on synthetic texts."""

import random

import pytest

from hornwork.llm.repeated_lines import remove_repeated_lines
from tests.comparison import sort_rows, rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    physical_plan,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_lines", "dropped", "kept_text"]


@pytest.mark.parametrize("min_documents, min_chars", [(3, 1), (8, 0), (2, 7)])
def test_removals_match_brute_force(spark, as_at_scale, min_documents, min_chars):
    rng = random.Random(min_documents)
    lines = [
        "",
        "Home",
        "HOME",
        "É",
        "é",
        "É Menu",
        "é menu",
        "\U0001f600" * 6,
        "\U0001f600" * 7,
    ]
    lines += [f"Line {i}" for i in range(120)]
    padding = ["", "", " ", "\t\v\f\r", " ", "\x1c"]

    def random_text() -> str:
        sampled_lines = rng.choices(lines, [9] * 9 + [1] * 120, k=rng.randint(1, 12))
        return "\n".join(
            rng.choice(padding) + line + rng.choice(padding) for line in sampled_lines
        )

    docs = list(enumerate([*(random_text() for _ in range(80)), *EDGE_CASE_TEXTS]))
    result_df = remove_repeated_lines(
        table(spark, docs, TEXTS_SCHEMA), min_documents, min_chars
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force.line_removals(
        docs, min_documents, min_chars
    )


def test_threshold_counts_documents_not_lines_or_rows(spark):
    docs = [
        (1, "a\na\na\nb"),
        (2, "a"),
        (2, "a"),
        (None, "b\nc"),
        (None, " B\r\n"),
        (None, None),
    ]
    input_df = with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA))
    result_df = remove_repeated_lines(input_df, min_documents=3)
    expected = [(1, 4, [3], "a\na\na"), (None, 2, [0], "c"), (None, 2, [0], "")]
    expected += [(2, 1, [], "a"), (2, 1, [], "a"), (None, 1, [], None)]
    assert rows(result_df, *RESULT_COLUMNS) == sort_rows(expected)
    assert_columns_preserved(result_df)
    assert remove_repeated_lines(result_df).columns == result_df.columns


def test_handles_text_with_many_lines_without_python_udfs(spark, capsys):
    unique_lines = [str(i) for i in range(150_000)]
    docs = [(1, "\nmenu\n".join(unique_lines)), (2, "menu")]
    result_df = remove_repeated_lines(table(spark, docs, TEXTS_SCHEMA), min_documents=2)
    assert "Python" not in physical_plan(result_df, capsys)
    assert rows(result_df, "n_dropped", "kept_text") == [
        (1, ""),
        (len(unique_lines) - 1, "\n".join(unique_lines)),
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(table(spark, [], TEXTS_SCHEMA)).collect() == []
