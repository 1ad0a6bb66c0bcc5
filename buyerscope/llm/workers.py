"""Helpers for running Python functions on executors over size-bounded slices of Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from buyerscope.runtime import add_package_to_worker_path

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 1 << 20

_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def bounded_slices(rows: Rows, max_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        middle = len(rows) // 2
        yield from bounded_slices(rows[:middle], max_bytes)
        yield from bounded_slices(rows[middle:], max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to bounded slices of a column as an Arrow UDF of SQL type ``return_type``."""
    _configure_arrow_batch_size(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, bounded_slices(batch, max_bytes))
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_slices, return_type)(column)


def map_values(column: Column | str, func: Callable, return_type: str) -> Column:
    """Like ``map_slices``, but for a scalar Python function; nulls are passed as ``None``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_values(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return map_slices(column, apply_to_values, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches; it may yield any number of batches."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    """Decode each byte string into a list of little-endian 32-bit token ids."""
    offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a batch size.

    Spark's default 64 MB batches are held in multiple copies, off-heap and in the Python worker.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONFIG_KEY, _BATCH_BYTES)
