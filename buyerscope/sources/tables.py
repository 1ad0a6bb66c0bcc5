"""Typed access to a folder of marketplace tables."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from buyerscope.frames import to_column_map
from buyerscope.runtime import run_concurrently_by_key
from buyerscope.sources import files
from buyerscope.sources.schemas import COLUMNS, REVIEW_COMMENTS, to_ddl

Tables = Mapping[str, DataFrame]


class InputError(ValueError):
    """Raised when a job's folders are unusable, for example due to a missing table or column."""


def require_columns(
    source: str, actual: Collection[str], required: Iterable[str]
) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``source``."""
    missing = [column for column in required if column not in actual]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")


def replace_nan_with_null(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace NaN with null in every column declared as a double."""
    exprs = {
        name: f"nanvl({name}, NULL)"
        for name, dtype in columns.items()
        if dtype == "double"
    }
    return df.withColumns(to_column_map(exprs)) if exprs else df


def table_file(table: str) -> str:
    """Return the name of a table's Parquet file or directory within an input folder."""
    return f"{table}.parquet"


def get_required_columns(columns: Iterable[str]) -> list[str]:
    """Return the required input columns; only the review comments are optional."""
    return [column for column in columns if column not in REVIEW_COMMENTS]


def read_parquet_column_names(
    spark: SparkSession, path: str, **options: bool
) -> list[str] | None:
    """Return the columns of the Parquet files at ``path``, or None if there are no such files."""
    if not files.exists(spark, path):
        return None
    try:
        return spark.read.parquet(path, **options).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_validated_parquet(
    spark: SparkSession, path: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Validate a Parquet table's required columns, then read it with its declared schema.

    Without validation, Spark would read a missing column as nulls and produce empty results.
    """
    if (actual_columns := read_parquet_column_names(spark, path)) is None:
        raise InputError(f"the table {name} is missing: nothing found at {path}")
    require_columns(name, actual_columns, get_required_columns(columns))
    return spark.read.schema(to_ddl(columns)).parquet(path)


class Marketplace(Mapping[str, DataFrame]):
    """A lazy mapping of an input folder's tables, each validated and loaded on first access.

    A table's files are listed once, so all passes of a job see the same rows. Operators accept any
    mapping of names to DataFrames, so catalog tables work as well.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = read_validated_parquet(
                self._spark, self._path(table), table, COLUMNS[table]
            )
            self._opened.setdefault(table, replace_nan_with_null(df, COLUMNS[table]))
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return (
            table for table in COLUMNS if files.exists(self._spark, self._path(table))
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def require(self, *tables: str) -> Marketplace:
        """Load and validate ``tables`` concurrently, to fail before a job computes or writes."""
        run_concurrently_by_key(self._spark, tables, self.__getitem__)
        return self

    def fingerprint(self, *tables: str) -> str:
        """Return a short hash of the byte sizes of ``tables``."""
        sizes = [
            files.get_total_bytes(self._spark, self._path(table)) for table in tables
        ]
        return hashlib.sha256(repr(sizes).encode()).hexdigest()[:16]

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table_file(table)}"
