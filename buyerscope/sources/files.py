"""Directory listings and marker files on any Hadoop-compatible file system. Never deletes files."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str, *, escaped: bool = True) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if escaped else qualified_path.toString()
    )


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. The write is atomic because the file has no content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write the completion marker to ``directory``."""
    write_marker(spark, f"{directory}/{FINISHED_MARKER}")


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the completion marker."""
    return exists(spark, f"{directory}/{FINISHED_MARKER}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
