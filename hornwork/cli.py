"""Command-line interface: ``python -m hornwork`` or ``spark-submit hornwork/__main__.py``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hornwork import queries
from hornwork.functions.shapes import RULE_TYPES
from hornwork.jobs.mining import infer_from_run, mine_files, resume_mining
from hornwork.jobs.reporting import append_to_report
from hornwork.session import get_session
from hornwork.settings import MAX_DEGREE, MIN_CONFIDENCE, MIN_SUPPORT


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in :mod:`hornwork.queries`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if is_job and not name.startswith("_"):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hornwork").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hornwork", description="Score and apply Horn rules."
    )
    commands = parser.add_subparsers(required=True)

    mine = commands.add_parser(
        "mine", help="score candidate rule files against a fact dump"
    )
    mine.add_argument("facts", help="text lines: pred subj obj")
    mine.add_argument("schema", help="text lines: pred [domain range]")
    mine.add_argument(
        "rules", help="text lines: head body1 [body2]; %%d stands for the rule type"
    )
    mine.add_argument("output", help="a folder that holds no results yet")
    mine.add_argument("log_file", nargs="?")
    mine.add_argument(
        "--max-degree", type=int, default=MAX_DEGREE, help="the hub limit"
    )
    mine.add_argument(
        "--types", type=int, nargs="+", choices=RULE_TYPES, default=RULE_TYPES
    )
    mine.add_argument(
        "--parts", type=int, default=1, help="score each type in so many batches"
    )
    mine.add_argument("--strict", action="store_true", help="fail on an invalid line")
    mine.add_argument(
        "--reuse-output", action="store_true", help="complete a used output folder"
    )
    mine.set_defaults(command=_mine)

    resume = commands.add_parser(
        "resume", help="finish a stopped run from its output folder"
    )
    resume.add_argument("output")
    resume.add_argument("log_file", nargs="?")
    resume.set_defaults(command=_resume)

    infer = commands.add_parser(
        "infer", help="infer facts with the rules of a finished run"
    )
    infer.add_argument("output", help="the run's output folder")
    infer.add_argument(
        "destination", help="where to write the inferred facts, as Parquet"
    )
    infer.add_argument("--min-support", type=int, default=MIN_SUPPORT)
    infer.add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)
    infer.set_defaults(command=_infer)

    report = commands.add_parser(
        "report", help="append named statistics to a readable report"
    )
    report.add_argument(
        "stats", help="text lines: rule_id head body1 [body2] support predictions"
    )
    report.add_argument("rules", help="text lines: rule_id head body1 [body2]")
    report.add_argument("dictionary", help="text lines: pred pred_id")
    report.add_argument("report", help="the report's folder")
    report.set_defaults(command=_report)

    run = commands.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", choices=sorted(get_available_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="where the job keeps its tables, if it has any")
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing its top"
    )
    run.set_defaults(command=_run)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _mine(options: argparse.Namespace) -> None:
    mine_files(
        get_session(),
        options.facts,
        options.schema,
        options.rules,
        options.output,
        options.log_file,
        max_degree=options.max_degree,
        rule_types=options.types,
        n_parts=options.parts,
        strict=options.strict,
        reuse_output=options.reuse_output,
    )


def _resume(options: argparse.Namespace) -> None:
    resume_mining(get_session(), options.output, options.log_file)


def _infer(options: argparse.Namespace) -> None:
    thresholds = options.min_support, options.min_confidence
    infer_from_run(get_session(), options.output, *thresholds).write.parquet(
        options.destination
    )


def _report(options: argparse.Namespace) -> None:
    input_paths = options.stats, options.rules, options.dictionary
    append_to_report(get_session(), *input_paths, options.report)


def _run(options: argparse.Namespace) -> None:
    job = get_available_jobs()[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} takes no --output; use --save to keep its result"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    result = job(get_session(), options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    for name, job in sorted(get_available_jobs().items()):
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
