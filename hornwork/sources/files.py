"""Hadoop file system helpers, with marker files to distinguish complete from partial output."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def is_finished(self) -> bool:
        """Return whether this directory has a completion marker."""
        return (self / FINISHED_MARKER).exists()

    def notes(self) -> dict[str, Any]:
        """Read the metadata stored in the completion marker."""
        stream = self._file_system.open((self / FINISHED_MARKER)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def mark_finished(self, **metadata: Any) -> None:
        """Write the completion marker atomically by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        with temp_file.appending() as write_line:
            write_line(json.dumps(metadata))
        temp_file._rename(self / FINISHED_MARKER)

    def publish(
        self, write_fn: Callable[[str], dict[str, Any] | None], **metadata: Any
    ) -> None:
        """Write this directory by calling ``write_fn(path)``, unless it is already complete.

        The marker stores ``metadata`` and any values ``write_fn`` returns. Partial output from an
        interrupted write is renamed with an ``_unfinished`` prefix, which Spark's readers skip.
        """
        if self.is_finished():
            return
        if self.exists():
            parent = Location(self.spark, self._hadoop_path.getParent().toString())
            self._rename(
                parent / f"_unfinished-{self._hadoop_path.getName()}-{uuid.uuid4().hex}"
            )
        self.mark_finished(**metadata, **(write_fn(self.path) or {}))

    @contextmanager
    def appending(self) -> Iterator[Callable[[str], None]]:
        """Open this file for appending and yield a function that writes one line."""
        file_system = self._file_system
        if file_system.getScheme() == "file":
            file_system = file_system.getRawFileSystem()
        path = self._hadoop_path
        stream = (
            file_system.append(path)
            if self.exists()
            else file_system.create(path, False)
        )

        def write_line(line: str) -> None:
            stream.write(f"{line}\n".encode())
            stream.flush()

        try:
            yield write_line
        finally:
            stream.close()

    def _rename(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted explicitly, with its parent or on JVM exit."""

    def __init__(self, parent: Location | TemporaryFolder):
        is_nested = isinstance(parent, TemporaryFolder)
        self.location = (
            parent.location if is_nested else parent
        ) / f"hornwork-{uuid.uuid4().hex}"
        self._file_system = self.location._file_system
        if not is_nested:
            self._file_system.mkdirs(self.location._hadoop_path)
            self._file_system.deleteOnExit(self.location._hadoop_path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.cancelDeleteOnExit(self.location._hadoop_path)
        self._file_system.delete(self.location._hadoop_path, True)
