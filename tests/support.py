"""Test helpers for starting Spark, locating sample tables and comparing results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from buyerscope.plans import sql
from buyerscope.sources.schemas import COLUMNS

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def start_session() -> SparkSession:
    """Start a local SparkSession for the tests."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests plan thousands of tiny queries, so tune the JVM for fast compilation.
        .config("spark.driver.extraJavaOptions", " ".join(_FAST_STARTUP_JVM_OPTIONS))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with DST exposes any unintended conversion of TIMESTAMP_NTZ values.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset such as ``sf0.001``; skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB against the tables in ``folder``."""
    return connect_duckdb(folder).sql(sql.load_statement(name)).df()


def read_report(folder: Path) -> pd.DataFrame:
    """Read a job's CSV output without using Spark."""
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))))


def read_records(folder: Path) -> list[dict]:
    """Read a job's JSON Lines output without using Spark."""
    lines = (
        line
        for file in folder.glob("*.json")
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = connect_duckdb(folder).sql(statement)
    assert result_df.dtypes == list(
        zip(expected.columns, map(_to_spark_type, expected.types))
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"{tuple(got)} instead of {tuple(wanted)}"


def _to_spark_type(kind: object) -> str:
    name = str(kind).lower()
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
