"""Item price distributions on linear and logarithmic scales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import FACT_ROWS, fact_rows
from buyerscope.operators.distributions import kernel_density, histogram, money_as_ratio
from buyerscope.runtime import materialize

_VALID_LOG_PRICE_PREDICATE = "price > -1"


def price_counts(groups_df: DataFrame) -> DataFrame:
    """Materialize fact row counts per price, the only input the histograms and densities need."""
    return materialize(
        groups_df.filter("price IS NOT NULL").groupBy("price").agg(fact_rows())
    )


def price_histograms(counts_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Compute histograms of ``price_counts`` on linear and log scales."""
    return _union_scales(
        histogram(counts_df, money_as_ratio("price"), FACT_ROWS, num_bins),
        histogram(
            counts_df.filter(_VALID_LOG_PRICE_PREDICATE),
            _log_price(),
            FACT_ROWS,
            num_bins,
        ),
    )


def price_densities(counts_df: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute kernel density estimates of ``price_counts`` on linear and log scales."""
    return _union_scales(
        kernel_density(counts_df, F.col("price"), FACT_ROWS, num_points),
        kernel_density(
            counts_df.filter(_VALID_LOG_PRICE_PREDICATE),
            _log_price(),
            FACT_ROWS,
            num_points,
        ),
    )


def _log_price() -> Column:
    return F.ln(F.col("price") + 1)


def _union_scales(linear_df: DataFrame, log_df: DataFrame) -> DataFrame:
    return linear_df.selectExpr("'price' AS measure", "*").union(
        log_df.selectExpr("'log_price' AS measure", "*")
    )
