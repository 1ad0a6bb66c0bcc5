"""Parse raw CSV lines into typed item rows, using each file's own header."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.csv_fields import MISSING_VALUES, parse_field, split_fields
from buyerscope.sources.schemas import COLUMNS

ITEM_COLUMNS = COLUMNS["order_items"]
OK = "ok"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the field count and item column positions for each file with a valid header.

    A header is valid if it contains every item column exactly once.
    """
    header_checks = (
        f"size(filter(fields, name -> name = '{c}')) = 1" for c in ITEM_COLUMNS
    )
    positions = ", ".join(
        f"int(array_position(fields, '{c}')) - 1" for c in ITEM_COLUMNS
    )
    return (
        lines.filter("line_no = 1")
        .select(
            "file_name",
            F.explode(F.array(split_fields(F.col("line_text")))).alias("fields"),
        )
        .filter(" AND ".join(header_checks))
        .selectExpr(
            "file_name", "size(fields) AS width", f"array({positions}) AS positions"
        )
    )


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a status and, if valid, its typed values.

    Headers are joined to the lines, so a large file can be parsed in parallel across tasks.
    """
    raw_fields = {
        column: F.expr(f"get(fields, positions[{position}])")
        for position, column in enumerate(ITEM_COLUMNS)
    }
    item = F.struct(
        *(
            parse_field(F.col(column), dtype).alias(column)
            for column, dtype in ITEM_COLUMNS.items()
        )
    )
    parse_failures = (
        F.isnull(f"item.{column}") & ~F.col(column).isin(*MISSING_VALUES)
        for column in ITEM_COLUMNS
    )
    status = (
        F.when(F.isnull("width"), BAD_HEADER)
        .when(F.expr("fields IS NULL OR size(fields) != width"), BAD_SHAPE)
        .when(reduce(or_, parse_failures), BAD_VALUE)
        .otherwise(OK)
    )
    return (
        lines.filter("line_no != 1 AND line_text != ''")
        .join(parse_valid_headers(lines), "file_name", "left")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_fields)
        .withColumn("item", item)
        .withColumn("status", status)
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            "status",
            *(
                f"IF(status = '{OK}', item.{column}, NULL) AS {column}"
                for column in ITEM_COLUMNS
            ),
        )
    )
