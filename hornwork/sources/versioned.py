"""A versioned Parquet table with numbered commits, for jobs that must resume after interruption."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornwork.plans.scratch import HIGH_COMPRESSION_CODEC, Table, store
from hornwork.sources.files import Location

_COMMIT_PREFIX = "commit-"
_SNAPSHOT_PREFIX = "snapshot-"


class VersionedTable:
    """Stores each commit in its own directory, so write cost scales with the change, not the table.

    Without a ``key``, commits are appends. With one, they are upserts on that key. Recommitting
    a completed version is a no-op, so replays are idempotent. A full snapshot is written every
    ``snapshot_every`` commits to limit read amplification. Files are never deleted. Concurrent
    writers are not supported.
    """

    def __init__(
        self, location: Location, key: Sequence[str] = (), snapshot_every: int = 32
    ):
        self.location = location
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def latest_version(self) -> int:
        """Return the version of the latest completed commit, or -1 if there is none."""
        return self._last_finished(_COMMIT_PREFIX)

    def commit(self, df: DataFrame, version: int | None = None) -> Table:
        """Commit ``df`` as ``version`` (default: the next one) and return that commit's rows."""
        version = self.latest_version() + 1 if version is None else version
        self._write(self._folder(_COMMIT_PREFIX, version), df)
        if version > 0 and version % self.snapshot_every == 0:
            self._write(self._folder(_SNAPSHOT_PREFIX, version), self.read(version))
        return self.rows_of(version)

    def rows_of(self, version: int) -> Table:
        """Return the rows written by a single commit."""
        commit_dir = self._folder(_COMMIT_PREFIX, version)
        metadata = commit_dir.notes()
        return Table(self._scan([commit_dir]), metadata["n_rows"], metadata["n_bytes"])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: the latest)."""
        version = self.latest_version() if version is None else version
        snapshot_version = self._last_finished(_SNAPSHOT_PREFIX, version)
        dirs = (
            [self._folder(_SNAPSHOT_PREFIX, snapshot_version)]
            if snapshot_version >= 0
            else []
        )
        delta_versions = [
            v for v in self._numbers(_COMMIT_PREFIX) if snapshot_version < v <= version
        ]
        dirs += [self._folder(_COMMIT_PREFIX, v) for v in delta_versions]
        if not dirs:
            raise FileNotFoundError(
                f"No table has been written to {self.location.path}"
            )
        if not self.key or len(dirs) == 1:
            return self._scan(dirs)

        base_df = self._scan(dirs[:1])
        updates_df = self._scan(dirs[1:])
        if len(dirs) > 2:
            dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("_file"))
            updates_df = (
                updates_df.withColumn("_file", F.col("_metadata.file_path"))
                .withColumn("_age", F.row_number().over(dedup_window))
                .where(F.col("_age") == 1)
                .select(*base_df.columns)
            )
        return updates_df.unionByName(base_df.join(updates_df, self.key, "left_anti"))

    def _folder(self, prefix: str, version: int) -> Location:
        return self.location / f"{prefix}{version:012d}"

    def _numbers(self, prefix: str) -> list[int]:
        names = self.location.children()
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def _last_finished(self, prefix: str, max_version: float = float("inf")) -> int:
        for version in reversed(self._numbers(prefix)):
            if version <= max_version and self._folder(prefix, version).is_finished():
                return version
        return -1

    def _scan(self, dirs: list[Location]) -> DataFrame:
        schema = StructType.fromJson(dirs[0].notes()["schema"])
        return self.location.spark.read.schema(schema).parquet(*[d.path for d in dirs])

    @staticmethod
    def _write(output_dir: Location, df: DataFrame) -> None:
        def write_table(path: str) -> dict[str, Any]:
            table = store(df, path, HIGH_COMPRESSION_CODEC)
            schema = df.schema.jsonValue()
            return {"n_rows": table.n_rows, "n_bytes": table.n_bytes, "schema": schema}

        output_dir.publish(write_table)
