"""Runtime helpers for checkpointing intermediate results and running Spark actions concurrently."""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_ROWS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="buyerscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/buyerscope-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, for lookup tables and tables reused by many queries.

    Unlike ``materialize``, this allows column pruning. Spark also knows the table's size when it
    plans a join, and broadcasts the table if it is below the session's broadcast threshold.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for a block that runs each query only once.

    Otherwise the files stay on the executors' disks until their references are garbage collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        elif previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine. On a cluster, ship the package with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def choose_partition_count(row_count: float, min_rows_per_task: int) -> int:
    """Choose the partition count for an iterative model fit.

    The count is independent of cluster size, so fits are reproducible across clusters. It grows
    with the square root of the row count, then linearly once tasks reach ``_MAX_ROWS_PER_TASK``.
    """
    sqrt_partitions = math.ceil(math.sqrt(row_count / min_rows_per_task))
    return max(1, sqrt_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, raising if any of them fails."""
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, keys: Sequence[K], task: Callable[[K], T]
) -> dict[K, T]:
    """Run ``task`` concurrently for all keys and return the results by key."""
    return dict(
        zip(keys, run_concurrently(spark, *(partial(task, key) for key in keys)))
    )


def once(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls ``factory`` on first use and caches the result."""
    lock = threading.Lock()
    cached_factory = cache(factory)

    def get_or_create() -> T:
        with lock:
            return cached_factory()

    return get_or_create
