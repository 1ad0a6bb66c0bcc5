"""Parquet tables bucketed by a join key, so that joins on that key do not shuffle the table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.sources import files
from buyerscope.sources.schemas import to_ddl

_BUCKET_COLUMN = "stored_bucket"
_BUCKETS_MARKER = "_BUCKETS-"


class BucketedTable:
    """A fully written Parquet directory, bucketed by ``key`` with one sorted file per bucket."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, schema: str | None = None
    ) -> None:
        file_names = files.list_names(spark, path)
        [marker] = (name for name in file_names if name.startswith(_BUCKETS_MARKER))
        self._key = key
        self._buckets = int(marker.removeprefix(_BUCKETS_MARKER))
        schema = schema or to_ddl(
            dict(spark.read.parquet(path).drop(_BUCKET_COLUMN).dtypes)
        )
        with _temporary_table_name(spark) as table_name:
            location = files.to_qualified_uri(spark, path, escaped=False)
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}, {_BUCKET_COLUMN} int) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {self._buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            self._rows = spark.table(table_name)

    @staticmethod
    def write(df: DataFrame, path: str, key: str, num_buckets: int = 0) -> None:
        """Write ``df`` bucketed by ``key``, with one bucket per shuffle partition by default."""
        spark = df.sparkSession
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed_df = df.repartition(num_buckets, key).withColumn(
            _BUCKET_COLUMN, _bucket_id(key, num_buckets)
        )
        with _temporary_table_name(spark) as table_name:
            bucketed_df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
                table_name, "parquet", path=path
            )
        files.write_marker(spark, f"{path}/{_BUCKETS_MARKER}{num_buckets}")
        files.mark_finished(spark, path)

    def near(
        self, batch: DataFrame, bucket_cache: dict[int, list[int]] | None = None
    ) -> DataFrame:
        """Return the rows in the buckets that the keys of ``batch`` hash to, pruning the rest.

        ``bucket_cache`` maps bucket counts to bucket IDs, for reuse across tables that are read
        for the same batch.
        """
        bucket_cache = {} if bucket_cache is None else bucket_cache
        if self._buckets not in bucket_cache:
            bucket_rows = (
                batch.select(_bucket_id(self._key, self._buckets)).distinct().collect()
            )
            bucket_cache[self._buckets] = [bucket_id for (bucket_id,) in bucket_rows]
        return self._rows.filter(
            F.col(_BUCKET_COLUMN).isin(bucket_cache[self._buckets])
        ).drop(_BUCKET_COLUMN)

    def join_to(self, batch: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``batch`` to the table on the bucket key, without shuffling the table."""
        return batch.join(self.near(batch), self._key, how)


def _bucket_id(key: str, num_buckets: int) -> Column:
    """Compute Spark's bucket ID. Storing it enables file skipping via Parquet statistics."""
    return F.pmod(F.hash(key), F.lit(num_buckets))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only tracks bucketing metadata in its catalog. Dropping the catalog entry does not affect
    the files or any DataFrame already created from the table.
    """
    table_name = f"buyerscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
