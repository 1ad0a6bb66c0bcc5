"""SparkSession setup and the default settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split partitions skewed by a hot product, seller or customer key, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Join keys are long strings, so prefer shuffled hash join to sort-merge when partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams accept arbitrarily late data, so state grows with the orders. Keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    existing_settings = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in existing_settings:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of the block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
