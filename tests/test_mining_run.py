"""Tests for the end-to-end text file mining job and the jobs that split it into parts."""

import shutil
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hornwork import cli
from hornwork.jobs import splitting
from hornwork.jobs.chaining import forward_chain
from hornwork.jobs.expansion import ExpandingKnowledgeBase
from hornwork.jobs.ingestion import ingest_dump
from hornwork.jobs.mining import (
    infer_from_run,
    mine_files,
    publish_scores,
    resume_mining,
)
from hornwork.jobs.reporting import read_report
from hornwork.operators.lines import InvalidLineError
from hornwork.queries import loading, mining, reports
from hornwork.sources.files import FINISHED_MARKER, Location
from hornwork.sources.run_files import RunFiles
from hornwork.sources.text import read_schema
from tests import samples
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_df, make_rules_df
from tests.test_scoring import counts


def write_lines(path: Path, lines) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_sorted_lines(directory: Path) -> list[str]:
    texts = (part.read_text(encoding="utf-8") for part in directory.glob("part-*"))
    return sorted(line for text in texts for line in text.split("\n") if line)


def files_in(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def copy_excluding(root: Path, target: Path, patterns: list[str]) -> Path:
    def get_excluded_names(directory: str, names: list[str]) -> list[str]:
        return [
            name for name in names if any(map(Path(directory, name).match, patterns))
        ]

    return shutil.copytree(root, target, ignore=get_excluded_names)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> list[str]:
    """Write the family graph input files, including deliberately malformed lines."""
    input_dir = tmp_path_factory.mktemp("inputs")
    edge_cases = [
        "",
        " \t",
        "\tknows  ann\x0bbob ",
        "knows ann",
        "adores gus ann",
        "likes a,1) (b c",
    ]
    facts_path = write_lines(input_dir / "facts", samples.FAMILY_FACTS + edge_cases)
    schema_lines = ["", "marriedTo\tPerson Person", *samples.FAMILY_SCHEMA]
    extra_rules = {2: ["", "knows likes", "knows knows knows", " knows\tknows"]}
    for rule_type, lines in samples.FAMILY_RULES.items():
        rule_lines = [] if rule_type == 5 else lines + extra_rules.get(rule_type, [])
        write_lines(input_dir / f"rules-{rule_type}", rule_lines)
    return [
        facts_path,
        write_lines(input_dir / "schema", schema_lines),
        str(input_dir / "rules-%d"),
    ]


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("run") / "output"
    options = ["--max-degree", "2", "--parts", "2"]
    cli.main(["mine", *inputs, str(root), str(root.parent / "log"), *options])
    return root


def test_final_rule_files(finished):
    duplicates = ["knows marriedTo 1 0.33333334"] * 2
    assert [
        read_sorted_lines(finished / f"output_rules_str-{n}") for n in range(1, 7)
    ] == [
        [*duplicates, "knows siblingOf 1 1.0", "marriedTo siblingOf 0 0.0"],
        [
            "hasParent hasChild 1 0.2",
            "knows knows 0 0.0",
            "marriedTo marriedTo 2 0.6666667",
        ],
        ["livesIn hasChild livesIn 1 0.5", "siblingOf hasChild hasChild 1 0.2"],
        ["hasChild marriedTo hasChild 4 1.0", "livesIn marriedTo livesIn 2 1.0"],
        [],
        ["marriedTo hasChild hasChild 2 0.4"],
    ]


def test_encoded_files(spark, finished):
    names = ["(b c", "a,1)", *"ann bob cid dee eve fay gus oslo rome".split()]
    entity_map = [(name, n) for n, name in enumerate(names, 1)]
    assert read_sorted_lines(finished / "entMap") == [
        f"({name},{n})" for name, n in entity_map
    ]
    assert rows(RunFiles(Location(spark, str(finished))).entities()) == entity_map
    predicate_lines = [f"{name} {n}" for n, name in enumerate(samples.FAMILY_SCHEMA, 1)]
    assert read_sorted_lines(finished / "predMap") == sorted(predicate_lines)

    facts = read_sorted_lines(finished / "facts_int")
    assert (len(facts), facts[:2]) == (18, ["-1 2 1", "-1 9 3"])
    candidates = ["200000001 1 1", "200000002 3 2", "200000006 5 5"]
    assert read_sorted_lines(finished / "cand_rules_int-2") == candidates
    assert (read_sorted_lines(finished / "h1"), read_sorted_lines(finished / "h2")) == (
        [],
        ["6 11"],
    )
    assert read_sorted_lines(finished / "preds") == ["-1", "1", "2", "3", "4", "5", "6"]
    assert read_sorted_lines(finished / "out_rules_int-6") == ["600000001 1 2 2 2 5"]


def test_invalid_lines_are_quarantined(spark, finished):
    assert rows(RunFiles(Location(spark, str(finished))).quarantine()) == [
        ("facts", None, "knows ann", "token_count", None),
        ("rules-2", 4, "knows likes", "unlisted_predicate", "likes"),
        ("rules-2", 5, "knows knows knows", "token_count", None),
    ]


def test_log_has_rule_counts_and_timings(finished):
    log = (finished.parent / "log").read_text()
    assert "type 6: 2 rules before pruning, 1 after" in log
    assert (
        "type 1: batch size 3, 2 batches" in log and "type 1: batch 2 of 2 took" in log
    )
    assert "type 5: reading 0 fact files" in log
    steps = [
        line.split(":")[0] for line in log.splitlines() if line.startswith("type ")
    ]
    assert steps == sorted(steps)
    assert all(f"type {n}: scoring took" in log for n in range(1, 7))


@pytest.mark.parametrize(
    "job",
    [reports.publish_scored_rules, reports.stats_store, loading.encode_knowledge_base],
)
def test_writers_reject_non_empty_output_directory(spark, data_dir, finished, job):
    with pytest.raises(FileExistsError):
        job(spark, data_dir, str(finished))


def test_report_appends_run_files_in_line_order(spark, finished, tmp_path):
    paths = [
        f"{finished}/cand_rules_int-6",
        f"{finished}/predMap",
        f"{tmp_path}/report",
    ]
    manual_stats = write_lines(
        tmp_path / "stats", ["600000002 5 6 6 0 9", "", "7 1 1 2 3"]
    )
    for stats_path in (
        manual_stats,
        finished / "out_rules_int-5",
        finished / "out_rules_int-6",
    ):
        cli.main(["report", str(stats_path), *paths])
    assert rows(read_report(spark, paths[-1])) == [
        (1, "knows livesIn livesIn 600000002 5 6 6 0 9"),
        (2, "UnKnown Pred UnKnown Pred 7 1 1 2 3"),
        (3, "marriedTo hasChild hasChild 600000001 1 2 2 2 5"),
    ]


def test_existing_output_root_is_rejected(spark, inputs, finished):
    with pytest.raises(FileExistsError):
        mine_files(spark, *inputs, str(finished))
    with pytest.raises(ValueError, match="was started with"):
        mine_files(spark, *inputs, str(finished), max_degree=3, reuse_output=True)


def test_reusing_output_root_requires_same_input_files(
    spark, inputs, finished, tmp_path
):
    root = shutil.copytree(finished, tmp_path / "output")
    settings = {"max_degree": 2, "n_parts": 2, "reuse_output": True}
    original_mtimes = files_in(root)
    mine_files(spark, *inputs, str(root), **settings)
    assert original_mtimes.items() <= files_in(root).items()
    other_facts = write_lines(tmp_path / "facts", samples.FAMILY_FACTS[1:])
    with pytest.raises(ValueError, match="other input_files"):
        mine_files(spark, other_facts, *inputs[1:], str(root), **settings)


def test_strict_mode_error_includes_invalid_line(spark, inputs, tmp_path):
    with pytest.raises(InvalidLineError, match="'knows ann'"):
        mine_files(spark, *inputs, str(tmp_path / "mined"), strict=True)
    with pytest.raises(InvalidLineError, match="'knows ann'"):
        ingest_dump(spark, inputs[0], str(tmp_path / "ingested"), strict=True)


def test_resume_recomputes_only_partially_written_rule_type(spark, finished, tmp_path):
    root = tmp_path / "output"
    shutil.copytree(finished, root, ignore=shutil.ignore_patterns("output_rules_str-*"))
    (root / "out_rules_int-4" / FINISHED_MARKER).unlink()
    # Simulate a truncated line left by an interrupted writer.
    write_lines(root / "out_rules_int-4" / "part-torn", ["400000003 5"])
    original_mtimes = files_in(root / "out_rules_int-3")

    stats = resume_mining(spark, str(root)).stats()
    assert files_in(root / "out_rules_int-3") == original_mtimes
    assert counts(stats.where("attempt = 2")) == {400000001: (4, 4), 400000002: (2, 2)}
    for n in range(1, 7):
        name = f"output_rules_str-{n}"
        assert read_sorted_lines(root / name) == read_sorted_lines(finished / name)


@pytest.mark.parametrize("lost", ["facts_int/part-*", "facts_by_pred"])
def test_run_resumes_from_text_or_clustered_facts(spark, finished, tmp_path, lost):
    excluded = [lost, "*_stats-*", "out_rules_int-4", "output_rules_str-*"]
    root = copy_excluding(finished, tmp_path / "output", excluded)
    resume_mining(spark, str(root))
    assert read_sorted_lines(root / "output_rules_str-4") == read_sorted_lines(
        finished / "output_rules_str-4"
    )


def test_inference_reads_only_files_with_body_predicates(spark, finished, tmp_path):
    thresholds = {"min_support": 3, "min_confidence": 0.9}
    body_pred_ids = {
        samples.FAMILY_SCHEMA.index(name) + 1 for name in ("marriedTo", "hasChild")
    }
    parts = (finished / "facts_by_pred" / "rows").glob("part-*")
    unrelated_parts = [
        part
        for part in parts
        if not body_pred_ids & {*pq.read_table(part)["pred"].to_pylist()}
    ]
    root = copy_excluding(finished, tmp_path / "output", ["facts_int/part-*"])
    for part in unrelated_parts:
        # Corrupt the file so that any task that opens it fails.
        write_lines(root / part.relative_to(finished), ["no table"])
    inferred = rows(infer_from_run(spark, str(root), **thresholds))
    assert unrelated_parts and len(inferred) == 4
    assert inferred == rows(infer_from_run(spark, str(finished), **thresholds))


def test_inference_from_completed_run_is_decoded(spark, finished, tmp_path):
    destination = str(tmp_path / "inferred")
    cli.main(
        [
            "infer",
            str(finished),
            destination,
            "--min-support",
            "2",
            "--min-confidence",
            "0.6",
        ]
    )
    inferred = rows(spark.read.parquet(destination))
    new_facts = [row for row in inferred if row[:3] not in samples.family_facts()]
    assert (len(inferred), new_facts) == (
        9,
        [("marriedTo", "fay", "eve", 2 / 3, 200000001)],
    )


def test_ingestion_counts_duplicates_and_quarantines_invalid_lines(
    spark, inputs, tmp_path
):
    facts = ingest_dump(spark, inputs[0], str(tmp_path))
    assert rows(facts.where("n_lines > 1")) == [("knows", "ann", "bob", 2)]
    assert facts.count() == 19
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("knows ann", "token_count")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    write_lines(tmp_path / "a", [f"p{n}" for n in range(1, 201)])
    write_lines(tmp_path / "b", ["", *[f"p{n}" for n in range(202, 301)]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        numbered = rows(read_schema(spark, str(tmp_path)), "line_no", "pred")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered == [(n, f"p{n}") for n in range(1, 301) if n != 201]


def test_published_scores_format_numbers_and_unknown_ids(spark, tmp_path):
    schema = "rule_type int, head long, body1 long, body2 long, support long, n_predictions long"
    stats = make_df(
        spark, [(1, 1, 9, None, 1, 10_000), (1, 1, 1, None, 2**40, 2**41)], schema
    )
    files = RunFiles(Location(spark, str(tmp_path)), rule_types=[1])
    publish_scores(
        stats, make_df(spark, [(1, "p")], "pred_id long, pred string"), files
    )
    expected = ["p Undefined_predicate 1 1.0E-4", f"p p {2**40} 0.5"]
    assert read_sorted_lines(tmp_path / "output_rules_str-1") == expected


def test_annotated_report_appends_to_existing_lines(spark, tmp_path):
    samples.add_file(tmp_path, "archive_preds", [(1, "p")])
    samples.add_file(tmp_path, "archive_rules", [(7, 1, 9, None)])
    samples.add_file(
        tmp_path, "archive_stats", [(7, 1, 1, 9, None, 2, 3), (8, 3, 1, 1, 1, 0, 1)]
    )
    for _ in range(2):
        assert (
            reports.annotate_rule_stats(
                spark, str(tmp_path), f"{tmp_path}/report"
            ).count()
            == 2
        )
    lines = ["UnKnown Pred UnKnown Pred 8 1 1 1 0 1", "p UnKnown Pred 7 1 9 2 3"]
    assert read_sorted_lines(tmp_path / "report") == sorted(lines * 2)


@pytest.mark.parametrize("block_bins", [6, 1024])
def test_groups_are_bounded_maximal_and_self_contained(
    spark, tmp_path, monkeypatch, block_bins
):
    monkeypatch.setattr(splitting, "BLOCK_BINS", block_bins)
    facts = {(f"p{n}", f"s{k}", "hub") for n in range(12) for k in range(n * n)}
    rules = [
        Rule(n, 4, f"p{n % 12}", f"p{n * 5 % 11}", f"p{n // 6}") for n in range(60)
    ]
    rules += [
        Rule(60, 1, "p0", "unused"),
        Rule(61, 1, "p11", "p10"),
        Rule(62, 2, "p11", "p10"),
    ]
    sizes = Counter(pred for pred, _, _ in facts)
    limit = ceil(len(facts) / 4)

    def count_facts(*rule_rows) -> int:
        predicates = {
            pred for row in rule_rows for pred in (row.head, row.body1, row.body2)
        }
        return sum(sizes[pred] for pred in predicates)

    input_dfs = make_facts_df(spark, facts), make_rules_df(spark, rules)
    grouped = splitting.split_mining_input(*input_dfs, str(tmp_path))
    groups = defaultdict(list)
    for row in grouped.collect():
        groups[row.group_no].append(row)
    assert sorted(groups) == list(range(1, len(groups) + 1))
    assert sorted(row.rule_id for group in groups.values() for row in group) == list(
        range(63)
    )
    for group in groups.values():
        assert len(group) == 1 or count_facts(*group) <= limit
        assert all(
            (row.rule_facts, row.group_facts) == (count_facts(row), count_facts(*group))
            for row in group
        )
    assert all(count_facts(*a, *b) > limit for a, b in combinations(groups.values(), 2))

    group_no, largest = max(groups.items(), key=lambda item: len(item[1]))
    group_facts, group_rules = splitting.read_group(spark, str(tmp_path), group_no)
    assert (group_facts.count(), group_rules.count()) == (
        count_facts(*largest),
        len(largest),
    )


def test_candidates_with_common_predicates_are_grouped(spark, tmp_path):
    sizes = {"a": 1, "b": 1, "c": 2, "big": 4}
    samples.add_file(
        tmp_path, "facts", [(p, f"s{n}", "o") for p in sizes for n in range(sizes[p])]
    )
    samples.add_file(tmp_path, "schema_lines", enumerate(sizes, 1))
    lines = ["a b", "b b", "c c", "big big", "big big"]
    samples.add_file(
        tmp_path, "rule_lines", [(1, *line) for line in enumerate(lines, 1)]
    )
    actual = [row[1:] for row in rows(mining.split_mining_input(spark, str(tmp_path)))]
    assert actual == [(2, 1, 2), (1, 1, 2), (2, 2, 2), (4, 3, 4), (4, 4, 4)]


def test_cli_runs_job_by_name(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "profile_hubs" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    output_dir = tmp_path / "profile"
    cli.main(
        [
            "run",
            "profile_hubs",
            data_dir,
            "--output",
            str(output_dir),
            "--save",
            result_path,
        ]
    )
    assert {path.name for path in output_dir.iterdir()} == {
        "subject_hubs",
        "object_hubs",
        "predicates",
    }
    assert spark.read.parquet(result_path).count() > 0
