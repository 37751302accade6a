"""Utilities for running NumPy code on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import policymill
from policymill.sources.files import write_bytes
from policymill.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it doesn't need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(policymill.__file__).parent
    if root.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in root.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(root.parent)), source.read_bytes()
                )
        path = (
            f"{create_scratch_folder(spark, 'code')}/policymill-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Batches], Batches],
    passthrough_columns: Iterable[str],
    added_schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that returns `passthrough_columns` followed by those in `added_schema` (DDL).

    With full documents, Spark's default batch size uses a lot of off-heap memory in both the JVM and the Python worker.
    A lower limit is set on the session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(added_schema),
        ]
    )
    return df.mapInArrow(map_fn, schema.toNullable())


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most `limit` bytes (or list elements) of `column`, plus one row."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        starts = find_run_starts(
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return a new batch with `columns` appended."""
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *columns.values()], [*batch.column_names, *columns]
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=is_null
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit counters to well-mixed 64-bit values using the SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
