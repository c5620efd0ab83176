"""Utilities for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import wardlight
from wardlight.session import new_scratch_path
from wardlight.sources.files import write_bytes

SLICE_BYTES = 4 << 20
# Just under two slices. The JVM and the Python worker each hold several copies of a batch (64 MB by default).
BATCH_BYTES = 8_000_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to Python workers and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on Python workers via a zip archive in the shared directory."""
    package_dir = Path(wardlight.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    spark.sparkContext.addPyFile(
        write_bytes(
            spark, f"{new_scratch_path(spark, 'library')}.zip", zip_buffer.getvalue()
        )
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices holding a few megabytes of the ``sized_by`` column. Rows are never split."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch[sized_by]).to_numpy(), SLICE_BYTES
            ):
                yield func(batch[row_slice])
                release_memory()

    return map_batches(df, process_slices, schema)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy each retain freed memory, and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding each slice's first item, is at most ``limit``."""
    return slice_by_key(np.cumsum(sizes, dtype=np.int64) // limit)


def slice_by_key(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values in ``keys``."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)])
        if start < stop
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_column: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of at most ``max_rows``, each with a single ``group_column`` value."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        groups = slice_by_key(combined[group_column].to_numpy(zero_copy_only=False))
        chunks = [
            combined[start : min(start + max_rows, group.stop)]
            for group in groups
            for start in range(group.start, group.stop, max_rows)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``data`` as a binary array split at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
