"""Definitions of row counts and column aggregates over an order's fact rows.

An order has three *line tables*: items, payments and reviews. Each measure reads only one of them,
which lets ``facts`` evaluate it without joining the individual lines.
"""

from __future__ import annotations

from typing import NamedTuple

from buyerscope.sources.schemas import (
    CATALOGUE_TABLES,
    COLUMNS,
    FACT_COLUMNS,
    ITEMS,
    LINE_TABLES,
    MONEY,
)

# The line table that determines each line-level fact column.
LINE_TABLE_BY_COLUMN = {
    column: table if table in LINE_TABLES else ITEMS
    for table in (*LINE_TABLES, *CATALOGUE_TABLES)
    for column in COLUMNS[table]
    if column in FACT_COLUMNS and column != "order_id"
}

# Fact columns that are constant within an order.
ORDER_COLUMNS = tuple(
    column for column in FACT_COLUMNS if column not in LINE_TABLE_BY_COLUMN
)


class FactCount(NamedTuple):
    """A fact row count: the product of the SQL ``aggregate`` across an order's line tables."""

    name: str
    aggregate: str = "count(*)"
    clean_only: bool = False


class Measure(NamedTuple):
    """A SQL aggregate over one line table. It must ignore rows where its columns are null.

    An ``additive`` measure scales with the join fan-out: a sum does, a minimum does not.
    """

    name: str
    line: str
    aggregate: str
    additive: bool = False


def total(column: str) -> Measure:
    """Define ``<column>_sum``, the sum over the fact rows."""
    return Measure(
        f"{column}_sum", LINE_TABLE_BY_COLUMN[column], f"sum({column})", additive=True
    )


def sum_of_squares(column: str) -> Measure:
    """Define ``<column>_squares``, the sum of squares over the fact rows."""
    return Measure(
        f"{column}_squares",
        LINE_TABLE_BY_COLUMN[column],
        f"sum({column} * {column})",
        additive=True,
    )


def filled(column: str) -> Measure:
    """Define ``<column>_count``, the number of fact rows where the column is not null."""
    return Measure(
        f"{column}_count",
        LINE_TABLE_BY_COLUMN[column],
        f"count({column})",
        additive=True,
    )


def lowest(column: str) -> Measure:
    """Define ``<column>_min``, the minimum value."""
    return Measure(f"{column}_min", LINE_TABLE_BY_COLUMN[column], f"min({column})")


def highest(column: str) -> Measure:
    """Define ``<column>_max``, the maximum value."""
    return Measure(f"{column}_max", LINE_TABLE_BY_COLUMN[column], f"max({column})")


def covariance(x_col: str, y_col: str) -> Measure:
    """Define the exact population covariance of two money or count columns of one line table."""
    x, y = (f"CAST({column} AS {MONEY})" for column in (x_col, y_col))
    n = f"count({x_col})"
    aggregate = (
        f"try_divide(double({n} * sum({x} * {y}) - sum({x}) * sum({y})), pow({n}, 2))"
    )
    return Measure(
        f"{x_col}_{y_col}_covariance", LINE_TABLE_BY_COLUMN[x_col], aggregate
    )
