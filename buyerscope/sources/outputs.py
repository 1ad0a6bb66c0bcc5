"""Per-job output directories and result writers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.runtime import new_scratch_path
from buyerscope.sources import csv_files, files
from buyerscope.sources.buckets import BucketedTable
from buyerscope.sources.tables import InputError

log = logging.getLogger(__name__)

_OWNER_MARKER = "_BUYERSCOPE"
_INPUT_MARKER = "_INPUT-"
_MAX_NAME_LENGTH = 100


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new scratch path on the cluster's shared storage."""
    return output_dir or new_scratch_path(spark)


def safe_folder_name(column: str) -> Column:
    """URL-encode a column for use as a portable folder name, hashing values that are too long."""
    encoded = F.url_encode(column)
    return F.when(F.length(encoded) <= _MAX_NAME_LENGTH, encoded).otherwise(
        F.sha2(column, 256)
    )


class JobOutput:
    """Writes a job's results to ``<output_dir>/<job>/<result>``.

    A write overwrites only the previous result with the same job and name, so ``output_dir`` can be
    shared with other jobs and unrelated files. A non-empty job folder without the ownership marker
    is rejected. Write failures propagate to the caller.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_root(spark, output_dir)}/{job}"
        existing_names = files.list_names(spark, self.folder)
        if not existing_names:
            files.write_marker(spark, self.path(_OWNER_MARKER))
        elif _OWNER_MARKER not in existing_names:
            raise InputError(f"{self.folder} holds files that are not results of {job}")
        log.info("%s writes to %s", job, self.folder)

    def tie_to_input(self, fingerprint: str) -> None:
        """Record the input fingerprint, raising ``InputError`` if a different one is recorded."""
        marker = _INPUT_MARKER + fingerprint
        for name in files.list_names(self.spark, self.folder):
            if name.startswith(_INPUT_MARKER) and name != marker:
                raise InputError(
                    f"{self.folder} belongs to other input; name a new output folder"
                )
        files.write_marker(self.spark, self.path(marker))

    def path(self, name: str) -> str:
        """Return the output path of the named result."""
        return f"{self.folder}/{name}"

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 JSON Lines, one record per row, including null fields."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)

    def write_csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        """Write CSV files with a header row."""
        csv_files.write_csv(
            df, self.path(name), mode="overwrite", compression=compression
        )

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        files.mark_finished(self.spark, self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.selectExpr(*df.columns)

    def is_finished(self, name: str) -> bool:
        """Return whether any run has finished writing the table ``name``."""
        return files.is_finished(self.spark, self.path(name))

    def table_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the table if a previous run completed it; otherwise build and write it."""
        if self.is_finished(name):
            log.info("keeping the finished table %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        return self.write_table(name, build())

    def bucketed_once(
        self, name: str, join_key: str, build: Callable[[], DataFrame]
    ) -> BucketedTable:
        """Like ``table_once``, but bucketed by ``join_key`` for joins with many small batches."""
        parent = self.path(name)
        attempts = (
            f"{parent}/{entry}" for entry in files.list_names(self.spark, parent)
        )
        folder = next(
            (path for path in attempts if files.is_finished(self.spark, path)), None
        )
        if folder is None:
            folder = f"{parent}/{uuid.uuid4().hex}"
            BucketedTable.write(build(), folder, join_key)
        return BucketedTable(self.spark, folder, join_key)
