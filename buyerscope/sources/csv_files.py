"""Read and write CSV files with headers so that all values round-trip losslessly."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.frames import to_column_map
from buyerscope.sources.csv_records import read_records
from buyerscope.sources.schemas import TIME, to_ddl
from buyerscope.sources.tables import require_columns

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the value.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write ``df`` as a directory of CSV files with headers."""
    # Cast timestamps to strings, since the writer's default format truncates microseconds.
    timestamp_casts = {
        name: f"string({name})" for name, dtype in df.dtypes if dtype == TIME
    }
    writer = df.withColumns(to_column_map(timestamp_casts)).write.options(**_DIALECT)
    writer.csv(path, mode, compression, header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    empty_is_null: bool = True,
) -> DataFrame:
    """Read the declared ``columns`` from a CSV file or directory, matching them by header name.

    Extra columns, such as a saved row index, are dropped. Regardless of file size, the job fails on
    a missing column, mismatched headers, a record with the wrong number of fields or a value that
    cannot be cast to its type. With ``empty_is_null=False``, a quoted empty field is read as an
    empty string, matching the output of ``write_csv``.
    """
    header, records = read_records(spark, path)
    header_names = next(csv.reader([header]))
    require_columns(f"the header of {path}", header_names, columns)
    options = {**_DIALECT, "mode": "FAILFAST"}
    if not empty_is_null:
        # Unquoted empty fields are null with any nullValue; with the default, quoted ones are too.
        options["nullValue"] = "\0null\0"
    schema = to_ddl({str(position): "string" for position in range(len(header_names))})
    parsed_df = records.select(F.from_csv("record", schema, options).alias("fields"))
    string_df = parsed_df.select(
        *(F.col(f"fields.{header_names.index(name)}").alias(name) for name in columns)
    )
    return string_df.selectExpr(
        *(f"{_typed(name, dtype)} AS {name}" for name, dtype in columns.items())
    )


def _typed(column: str, dtype: str) -> str:
    if dtype == "string":
        return column
    value_expr = f"nullif({column}, 'NaN')"
    if dtype.endswith("int"):
        # pandas exports integers as floats (e.g. 40.0) if the column has a missing value.
        value_expr = f"IF(endswith({column}, '.0'), left({column}, length({column}) - 2), {value_expr})"
    return f"CAST({value_expr} AS {dtype})"
