"""Aggregates over pre-aggregated rows, each representing ``fact_rows`` rows of the wide table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from buyerscope.sources.schemas import MONEY

FACT_ROWS = "fact_rows"


def fact_rows() -> Column:
    """Count the fact rows in a group."""
    return F.sum(FACT_ROWS).alias(FACT_ROWS)


def to_cents(amount: Column) -> Column:
    """Convert an integer or monetary amount to cents using exact decimal arithmetic."""
    return amount * Decimal(100)


def row_mean(column: str) -> Column:
    """Compute the fact-level mean for one pre-aggregated row from ``<column>_sum``."""
    return _mean(F.col(f"{column}_sum"), F.col(FACT_ROWS))


def fact_mean(column: str) -> Column:
    """Compute the fact-level mean for a group from the partial sums in ``<column>_sum``."""
    return _mean(F.sum(f"{column}_sum"), F.sum(FACT_ROWS))


def rounded_fact_mean(column: str) -> Column:
    """Compute ``fact_mean`` with exact half-even rounding to two decimal places."""
    total_cents = to_cents(F.sum(f"{column}_sum"))
    row_count = F.sum(FACT_ROWS)
    remainder = F.pmod(total_cents, row_count)
    quotient = F.call_function("div", total_cents - remainder, row_count)
    round_up = (2 * remainder > row_count) | (
        (2 * remainder == row_count) & (quotient % 2 != 0)
    )
    return ((quotient + round_up.cast("int")) * Decimal("0.01")).cast(MONEY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(count_column), value_column))[value_column]


def pearson(x_column: str, y_column: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x_column) < F.max(x_column)) & (
        F.min(y_column) < F.max(y_column)
    )
    stddev_product = F.stddev_pop(x_column) * F.stddev_pop(y_column)
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x_column, y_column), stddev_product)
    )


def share(count_column: str, *partition_by: str) -> Column:
    """Return each row's share of its partition's total, in a summary with one row per label."""
    return F.col(count_column) / F.sum(count_column).over(
        Window.partitionBy(*partition_by)
    )


def _mean(total: Column, count: Column) -> Column:
    # Divide integer cents so that equal means produce identical doubles and tie in rankings.
    return to_cents(total).cast("double") / (count * 100.0)
