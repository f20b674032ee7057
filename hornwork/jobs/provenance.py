"""Input provenance checks that prevent a resumed job from mixing results of different inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.sources.files import Location


def bind_to_inputs(output: Location, **inputs: DataFrame | float | None) -> None:
    """Record the input fingerprints and settings for ``output``, or raise if they have changed."""
    current = {
        name: _compute_fingerprint(value) if isinstance(value, DataFrame) else value
        for name, value in inputs.items()
    }
    manifest = output / "_inputs"
    if not manifest.is_finished():
        manifest.mark_finished(**current)
    recorded = manifest.notes()
    if changed := [name for name in current if recorded.get(name) != current[name]]:
        raise ValueError(
            f"{output.path} was started with other {' and '.join(changed)}"
        )


def _compute_fingerprint(df: DataFrame) -> str:
    """Return the row count and a checksum that is independent of row and column order."""
    row_hash = F.xxhash64(*sorted(df.columns)).cast("decimal(28, 0)")
    n_rows, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{n_rows} rows, checksum {checksum}"
