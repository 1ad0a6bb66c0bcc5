"""File-based streaming sources and micro-batch execution."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from buyerscope.session import temporary_settings
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import COLUMNS, to_ddl
from buyerscope.sources.tables import (
    get_required_columns,
    require_columns,
    read_parquet_column_names,
    table_file,
    replace_nan_with_null,
)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class FileStreamSource:
    """A file stream's landing directory, batch size and trigger settings.

    ``landing_dir`` has the layout of an input folder and defaults to the job's input folder. A job
    processes the available files and exits, unless ``every`` sets a trigger interval such as
    ``'1 minute'``. Restarting with the same output folder resumes from the checkpoint.

    A stateful query's partition count is fixed when it first starts. Set it with
    ``state_partitions``; 0 uses the session's shuffle partition count.
    """

    landing_dir: str | None = None
    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int = 0

    def read(self, spark: SparkSession, input_dir: str, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema, validating columns if files exist."""
        columns = COLUMNS[table]
        folder = self.landing_dir or input_dir
        actual_columns = read_parquet_column_names(
            spark, f"{folder}/{table_file(table)}", recursiveFileLookup=True
        )
        if actual_columns is not None:
            require_columns(table, actual_columns, get_required_columns(columns))
        reader = spark.readStream.schema(to_ddl(columns)).options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        # Use a glob so the path can be a single file, a directory, or not exist yet.
        pattern = f"{folder}/{{{table_file(table)}}}"
        return replace_nan_with_null(reader.parquet(pattern), columns)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output: JobOutput,
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", output.path("progress"))
            .trigger(**trigger)
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_SETTING: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # The query copies the session config at startup, so the overrides can then be reverted.
        with temporary_settings(output.spark, overrides):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
