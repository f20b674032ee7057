"""Run NumPy kernels inside Spark tasks on size-bounded slices of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel's arrays are tens of times larger than its text; this keeps them near the CPU cache size.
SLICE_BYTES = 512 * 1024
SLICE_ROWS = 1024


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, replacing null with empty bytes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def slice_text_batch(
    batch: pa.RecordBatch, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch whose first column is text into slices of ``n_bytes`` plus at most one row."""
    sizes = (
        pc.binary_length(batch.column(0)).to_numpy().astype(np.int64)
        + n_bytes // SLICE_ROWS
    )
    slice_ids = (np.cumsum(sizes) - sizes) // n_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def with_text_columns(
    df: DataFrame, kernel: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using ``kernel``, replacing any with the same names.

    ``kernel`` receives a slice of the ``text`` column as a list of bytes, plus one list per column
    in ``inputs``. It returns one sequence per new column. All other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        output_batches = [
            _to_record_batch(
                kernel(*(column.to_pylist() for column in batch_slice.columns)),
                arrow_schema,
            )
            for batch_slice in slice_text_batch(batch)
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    output_struct = F.arrow_udf(apply, output_schema)(to_utf8_bytes(), *inputs)
    passthrough_columns = [
        "`" + name.replace("`", "``") + "`"
        for name in df.drop(*output_schema.names).columns
    ]
    # The generator blocks pushdown of filters on the new columns, which could run the kernel twice.
    return df.select(*passthrough_columns, F.inline(F.array(output_struct)))


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields one sequence per column of ``schema``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in kernel(batches))

    return df.mapInArrow(apply, output_schema)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def expand_run_lengths(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_ids,
        np.arange(len(run_ids)) - (np.cumsum(run_lengths) - run_lengths)[run_ids],
    )


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of ``matrix`` as one element of an Arrow binary array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def unpack_binary_values(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into a flat array of ``dtype`` values and the row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer[int(offsets[0]) : int(offsets[-1])], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
