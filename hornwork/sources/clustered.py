"""Fact storage clustered by predicate, so scans can skip files that a rule set does not need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.operators.body_join import compute_predicate_sizes
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.rules import RULE_PREDICATES, RuleSet
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import scratch_path
from hornwork.settings import shuffle_partitions
from hornwork.sources.files import Location

# Maximum number of predicates to push down as a scan filter. Larger sets use a semi join.
_MAX_PUSHED_PREDICATES = 10_000


@dataclass(frozen=True)
class ClusteredFacts:
    """Sorted facts in evenly sized Parquet files, with a ``catalog`` of files by predicate.

    The catalog columns are ``pred, size, files``. Large predicates span many files and small ones
    share a file, so neither predicate skew nor high cardinality affects file count or size.
    """

    df: DataFrame
    catalog: DataFrame
    folder: Location

    @classmethod
    def store(cls, facts: DataFrame, root: Location | None = None) -> Self:
        """Write the facts under ``root`` or a scratch path, reusing any completed output."""
        spark = facts.sparkSession
        root = root or Location(spark, scratch_path(spark))
        partitioned_df = facts.select(*TRIPLE_COLUMNS).repartitionByRange(
            shuffle_partitions(spark), *TRIPLE_COLUMNS
        )
        stored_df = _read_back(
            partitioned_df.sortWithinPartitions(*TRIPLE_COLUMNS), root / "rows"
        )
        files_col = F.collect_set("_metadata.file_name").alias("files")
        return cls(
            stored_df,
            _read_back(compute_predicate_sizes(stored_df, files_col), root / "catalog"),
            root / "rows",
        )

    @property
    def sizes(self) -> DataFrame:
        """Predicate sizes from :func:`~hornwork.operators.body_join.compute_predicate_sizes`."""
        return self.catalog.drop("files")

    def relevant_to(
        self, rules: RuleSet, roles: Sequence[str] = RULE_PREDICATES
    ) -> DataFrame:
        """Return the facts whose predicate appears in any rule in one of the given ``roles``.

        Files with no matching facts are never opened. In the remaining files, filter pushdown
        skips non-matching row groups and pages, regardless of how many rules use the predicates.
        """
        rule_preds = rules.predicates(roles)
        entries_df = balanced_join(
            self.catalog.drop("size"), rule_preds, "pred", "left_semi"
        )
        entries = entries_df.orderBy("pred").take(_MAX_PUSHED_PREDICATES + 1)
        if len(entries) <= _MAX_PUSHED_PREDICATES:
            pruned_df = self._read({name for entry in entries for name in entry.files})
            return pruned_df.where(
                F.col("pred").isin([entry.pred for entry in entries])
            )
        file_rows = entries_df.select(F.explode("files")).distinct().collect()
        pruned_df = self._read({name for [name] in file_rows})
        return balanced_join(pruned_df, rule_preds.distinct(), "pred", "left_semi")

    def files_in(self, df: DataFrame) -> set[str]:
        """Return the files of this table that ``df`` scans."""
        return set(df.inputFiles()).intersection(self.df.inputFiles())

    def _read(self, names: set[str]) -> DataFrame:
        paths = sorted((self.folder / name).path for name in names)
        reader = self.folder.spark.read.schema(self.df.schema)
        return reader.parquet(*paths) if paths else self.df.limit(0)


def _read_back(df: DataFrame, location: Location) -> DataFrame:
    location.publish(df.write.parquet)
    return location.spark.read.schema(df.schema).parquet(location.path)
