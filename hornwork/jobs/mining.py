"""End-to-end mining job over text files: encode, profile, prune, score and publish."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.shapes import RULE_TYPES
from hornwork.jobs.batches import RuleBatch, prepared_batches
from hornwork.jobs.provenance import bind_to_inputs
from hornwork.operators import encoding, lines
from hornwork.operators.codes import EntityCodes
from hornwork.operators.facts import TRIPLE_COLUMNS, store_sorted
from hornwork.operators.inference import infer_facts
from hornwork.operators.profiling import find_hubs
from hornwork.operators.pruning import prune_rules
from hornwork.operators.rules import (
    BODY_COLUMNS,
    BODY_PREDICATES,
    Rules,
    RuleSet,
    with_confidence,
)
from hornwork.operators.scoring import mine_rules, filter_reliable_rules
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.ordering import number_rows
from hornwork.plans.scratch import materialize, measure_table
from hornwork.settings import MAX_DEGREE
from hornwork.sources.clustered import ClusteredFacts
from hornwork.sources.files import Location
from hornwork.sources.run_files import RunFiles
from hornwork.sources.text import InputFiles, read_fact_lines, read_rules, read_schema

logger = logging.getLogger(__name__)

_ATTEMPTS_DIR = "_attempts"
_Stored = TypeVar("_Stored")


def mine_files(
    spark: SparkSession,
    facts_path: str,
    schema_path: str,
    rules_path: str,
    output_root: str,
    log_file: str | None = None,
    *,
    max_degree: int = MAX_DEGREE,
    rule_types: Sequence[int] = RULE_TYPES,
    n_parts: int = 1,
    strict: bool = False,
    reuse_output: bool = False,
    stop_after_type: int | None = None,
) -> RunFiles:
    """Score the candidate rules in ``rules_path``, where ``%d`` is a placeholder for the rule type.

    Rule types are scored sequentially, each in at most ``n_parts`` batches, which limits shuffle
    size without affecting the counts. Encoded facts are clustered by predicate, so each type or
    batch reads only the files for the predicates it references. The facts and completed batches
    are persisted under the output root, so an interruption loses only the batch in progress.

    Invalid lines are quarantined, or fail the run if ``strict`` is set. An output root with
    existing results is rejected unless ``reuse_output`` is set, in which case completed work is
    skipped. Reuse fails if the path, size or modification time of an input file has changed.
    ``stop_after_type`` stops the run early; use :func:`resume_mining` to complete it.
    """
    files = RunFiles(Location(spark, output_root), sorted(set(rule_types)))
    if not files.rule_types or not set(files.rule_types) <= set(RULE_TYPES):
        raise ValueError(f"Rule types must be some of {RULE_TYPES}, not {rule_types}")
    if n_parts < 1:
        raise ValueError(f"There must be at least one part, not {n_parts}")
    if not reuse_output:
        files.require_unused()

    with _open_run_log(spark, log_file) as log:
        attempt = _MiningAttempt(files, log, max_degree, n_parts)
        inputs = InputFiles(facts_path, schema_path, rules_path)
        if files.has_encoding():
            _bind_to_input_files(inputs, files)
            facts, rules = _load_encoding(files)
        else:
            with attempt.timed("encoding"):
                facts, rules = _write_encoding(
                    inputs, files, strict, partial(_write_clustered_facts, files)
                )
        attempt.mine(facts, rules, stop_after_type)
    return files


def resume_mining(
    spark: SparkSession, output_root: str, log_file: str | None = None
) -> RunFiles:
    """Finish a stopped run from its output root alone, with the settings it was started with."""
    files, settings = _load_started_run(Location(spark, output_root))
    facts, rules = _load_encoding(files)
    with _open_run_log(spark, log_file) as log:
        _MiningAttempt(files, log, **settings).mine(facts, rules)
    return files


def encode_files(inputs: InputFiles, files: RunFiles, strict: bool = False) -> None:
    """Write the dictionaries, the encoded facts and the encoded rules as text."""
    _write_encoding(inputs, files, strict, files.write_facts)


def _write_encoding(
    inputs: InputFiles,
    files: RunFiles,
    strict: bool,
    store_facts: Callable[[DataFrame], _Stored],
) -> tuple[_Stored, DataFrame]:
    """Encode and write the inputs. Return the result of ``store_facts`` and the encoded rules."""
    spark = files.spark
    schema = read_schema(spark, inputs.schema)
    fact_lines, rule_lines, predicates = run_concurrently(
        spark,
        lambda: materialize(
            lines.drop_valid_line_text(read_fact_lines(spark, inputs.facts))
        ),
        lambda: materialize(read_rules(spark, inputs.rules, schema, files.rule_types)),
        lambda: materialize(encoding.build_predicate_dictionary(schema)),
    )
    if strict:
        lines.require_valid_lines(fact_lines)
        lines.require_valid_lines(rule_lines)

    def initialize_output() -> None:
        _bind_to_input_files(inputs, files)
        files.write_quarantine(lines.get_line_errors(fact_lines, rule_lines))

    triples = lines.filter_valid_rows(fact_lines).select(*TRIPLE_COLUMNS)
    entities, rules, _ = run_concurrently(
        spark,
        lambda: encoding.build_entity_dictionary(triples),
        lambda: materialize(
            encoding.encode_rules(lines.extract_candidate_rules(rule_lines), predicates)
        ),
        initialize_output,
    )
    facts, *_ = run_concurrently(
        spark,
        lambda: store_facts(encoding.encode_facts(triples, predicates, entities)),
        lambda: files.write_dictionaries(entities, predicates),
        lambda: files.write_candidates(rules),
    )
    return facts, rules


def _write_clustered_facts(files: RunFiles, facts: DataFrame) -> ClusteredFacts:
    """Persist the encoded facts clustered by predicate, then export that copy as text."""
    clustered = files.clustered_facts(facts)
    files.write_facts(clustered.df)
    return clustered


def publish_scores(stats: DataFrame, predicates: DataFrame, files: RunFiles) -> None:
    """Decode the rule statistics, add confidence and write the final rule files."""
    files.write_scored_rules(
        materialize(with_confidence(encoding.decode_rules(stats, predicates)))
    )


def infer_from_run(
    spark: SparkSession,
    output_root: str,
    min_support: int = 0,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Apply a completed run's rules to its encoded facts and return the decoded inferred facts.

    Reads only the files for the body predicates of rules that meet both thresholds.
    """
    files, _ = _load_started_run(Location(spark, output_root))
    rules = RuleSet.of(
        filter_reliable_rules(files.stats(), min_support, min_confidence)
    )
    body_facts = files.clustered_facts().relevant_to(rules, BODY_PREDICATES)
    inferred = materialize(infer_facts(body_facts, rules))
    return encoding.decode_facts(
        inferred, files.predicates(), materialize(files.entities())
    )


def mine_tables(
    triples: DataFrame,
    schema: DataFrame,
    rules: DataFrame,
    max_degree: int = MAX_DEGREE,
) -> DataFrame:
    """Run the mining job on DataFrames: encode, score all rule types in one pass, and decode."""
    predicates, entities = run_concurrently(
        triples.sparkSession,
        lambda: materialize(encoding.build_predicate_dictionary(schema)),
        lambda: encoding.build_entity_dictionary(triples),
    )
    dictionary = measure_table(entities)
    if not dictionary.is_small:
        # The dictionary join needs a shuffle; compact join keys give the same ids in far fewer bytes.
        codes = EntityCodes.of_names(dictionary.select("entity"))
        triples, entities = codes.encode(triples), codes.encode(entities, ["entity"])
    facts = store_sorted(encoding.encode_facts(triples, predicates, entities))
    stats = mine_rules(facts, encoding.encode_rules(rules, predicates), max_degree)
    return with_confidence(encoding.decode_rules(stats, predicates))


class _MiningAttempt:
    """A numbered attempt at a mining run. Skips work completed by previous attempts."""

    def __init__(
        self, files: RunFiles, log: Callable[[str], None], max_degree: int, n_parts: int
    ):
        self.files = files
        self.log = log
        self.max_degree = max_degree
        self.n_parts = n_parts
        self.settings = dict(
            rule_types=files.rule_types, max_degree=max_degree, n_parts=n_parts
        )
        previous_attempts = _load_recorded_attempts(files.root)
        if previous_attempts and previous_attempts[0] != self.settings:
            raise ValueError(
                f"The run in {files.root.path} was started with {previous_attempts[0]}"
            )
        self.number = len(previous_attempts) + 1
        log(f"attempt {self.number} in {files.root.path} with {self.settings}")

    def mine(
        self,
        facts: ClusteredFacts,
        rules: DataFrame,
        stop_after_type: int | None = None,
    ) -> None:
        """Profile the facts, score the remaining rule types, and publish once all are scored."""
        files = self.files
        (files.root / _ATTEMPTS_DIR / f"{self.number:06d}").mark_finished(
            **self.settings
        )
        unscored_types = [
            rule_type
            for rule_type in files.rule_types
            if not files.has_stats(rule_type)
        ]
        types_to_score = [
            n for n in unscored_types if stop_after_type is None or n <= stop_after_type
        ]
        with self.timed("mining"):
            with self.timed("profiling and pruning"):
                (retained_rules, retained_counts), input_counts = run_concurrently(
                    files.spark,
                    lambda: self._profile_and_prune(facts, rules),
                    lambda: _count_by_type(rules),
                )
            parts = (
                part
                for n in types_to_score
                for part in self._parts(retained_rules, n, retained_counts[n])
            )
            with closing(prepared_batches(facts, parts)) as batches:
                for n in types_to_score:
                    self.log(
                        f"type {n}: {input_counts[n]} rules before pruning, {retained_counts[n]} after"
                    )
                    self._score(n, retained_counts[n], batches)
        if types_to_score == unscored_types:
            with self.timed("publishing"):
                publish_scores(files.stats(), files.predicates(), files)

    @contextmanager
    def timed(self, step: str) -> Iterator[None]:
        """Log the elapsed time of the enclosed block."""
        start_time = time.monotonic()
        yield
        self.log(f"{step} took {time.monotonic() - start_time:.1f} s")

    def _profile_and_prune(
        self, facts: ClusteredFacts, rules: DataFrame
    ) -> tuple[RuleSet, Counter]:
        """Return the rules retained after pruning, with batch numbers, and their counts by type."""
        files = self.files
        hubs = (
            files.hubs()
            if files.has_profile()
            else find_hubs(facts.df, self.max_degree)
        )
        hubs = materialize(hubs)
        rules_and_counts, _ = run_concurrently(
            files.spark,
            lambda: self._assign_batches(RuleSet.of(prune_rules(rules, hubs))),
            lambda: files.write_profile(hubs, facts.catalog.select("pred")),
        )
        return rules_and_counts

    def _batch_size(self, n_rules: int) -> int:
        return n_rules // self.n_parts + 1

    def _n_batches(self, n_rules: int) -> int:
        return -(-n_rules // self._batch_size(n_rules))

    def _assign_batches(self, rules: RuleSet) -> tuple[RuleSet, Counter]:
        """Assign each rule a ``batch``, ordering by rule body so each batch reads few predicates."""
        counts = _count_by_type(rules.df)
        batched = rules.df.withColumn("batch", F.lit(1))
        if self.n_parts > 1:
            type_offsets = F.lit(
                [sum(counts[prior_type] for prior_type in range(n)) for n in RULE_TYPES]
            )
            batch_sizes = F.lit([self._batch_size(counts[n]) for n in RULE_TYPES])
            index_in_type = (
                F.col("number") - 1 - F.element_at(type_offsets, F.col("rule_type"))
            )
            batch = (
                F.floor(index_in_type / F.element_at(batch_sizes, F.col("rule_type")))
                + 1
            )
            numbered = number_rows(rules.df, [*BODY_COLUMNS, "rule_id"], "number")
            batched = materialize(numbered.withColumn("batch", batch).drop("number"))
        self.files.write_batches(batched)
        return RuleSet(rules.table.derive(batched, growth=2), rules.needs_join), counts

    def _parts(self, rules: RuleSet, rule_type: int, n_rules: int) -> list[Rules]:
        """Return the rules of each pending batch of a type, or one empty part if it has no rules."""
        rules, batch_numbers = rules.of_type(rule_type), range(
            1, self._n_batches(n_rules) + 1
        )
        if len(batch_numbers) <= 1:
            return [rules]
        pending = [
            n
            for n in batch_numbers
            if not self.files.batch_stats(rule_type, n).is_finished()
        ]
        return [rules.df.where(F.col("batch") == batch_no) for batch_no in pending]

    def _score(
        self, rule_type: int, n_rules: int, batches: Iterator[RuleBatch]
    ) -> None:
        """Write one rule type's statistics, completing each batch before the next reads any facts."""
        log_prefix = f"type {rule_type}"
        n_batches = self._n_batches(n_rules)
        self.log(
            f"{log_prefix}: batch size {self._batch_size(n_rules)}, {n_batches} batches"
        )

        def score_next_batch() -> DataFrame:
            batch = next(batches)
            self.log(f"{log_prefix}: reading {len(batch.files)} fact files")
            return batch.stats()

        def ensure_batch_written(batch_no: int) -> str:
            batch_dir = self.files.batch_stats(rule_type, batch_no)
            step = f"{log_prefix}: batch {batch_no} of {n_batches}"
            if batch_dir.is_finished():
                self.log(f"{step} is kept from attempt {batch_dir.notes()['attempt']}")
            else:
                with self.timed(step):
                    batch_dir.publish(
                        score_next_batch().write.parquet, attempt=self.number
                    )
            return batch_dir.path

        with self.timed(f"{log_prefix}: scoring"):
            if n_batches > 1:
                stats = self.files.spark.read.parquet(
                    *map(ensure_batch_written, range(1, n_batches + 1))
                )
            else:
                stats = score_next_batch()
            self.files.write_stats(rule_type, stats, self.number)


def _count_by_type(rules: DataFrame) -> Counter:
    return Counter(dict(rules.groupBy("rule_type").count().collect()))


def _bind_to_input_files(inputs: InputFiles, files: RunFiles) -> None:
    bind_to_inputs(
        files.root, input_files=inputs.listing(files.spark, files.rule_types)
    )


def _load_encoding(files: RunFiles) -> tuple[ClusteredFacts, DataFrame]:
    return files.clustered_facts(), materialize(files.candidates())


def _load_started_run(root: Location) -> tuple[RunFiles, dict]:
    """Load the files and remaining settings of a run that completed the encoding step."""
    attempts = _load_recorded_attempts(root)
    if not attempts:
        raise FileNotFoundError(f"{root.path} holds no fully encoded mining run")
    settings = attempts[0]
    return RunFiles(root, settings.pop("rule_types")), settings


def _load_recorded_attempts(root: Location) -> list[dict]:
    attempts = [
        root / _ATTEMPTS_DIR / name for name in (root / _ATTEMPTS_DIR).children()
    ]
    return [
        {"n_parts": 1} | attempt.notes()
        for attempt in attempts
        if attempt.is_finished()
    ]


@contextmanager
def _open_run_log(
    spark: SparkSession, log_file: str | None
) -> Iterator[Callable[[str], None]]:
    """Yield a function that logs a message and also appends it to ``log_file``, if given."""
    if log_file is None:
        yield logger.info
        return
    with Location(spark, log_file).appending() as write_line:

        def log(message: str) -> None:
            logger.info(message)
            write_line(message)

        yield log
