"""Value counts, summary statistics, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.functions.aggregates import to_cents, share
from buyerscope.functions.bins import equal_width_bin, exact_equal_width_bin
from buyerscope.operators.quantiles import QUARTILES, exact_quantiles

# Beyond this many bandwidths, the Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10


class Ratio(NamedTuple):
    """An exact rational value as two integer columns. The denominator must be positive."""

    numerator: Column
    denominator: Column


class Axis(NamedTuple):
    """A range split into equal-width bins, with the expression for a row's bin index."""

    low: float
    width: float
    bins: int
    bin_no: Column

    def edge(self, bin_no: Column) -> Column:
        """Return the lower edge of a bin."""
        return self.low + bin_no * self.width / self.bins


def money_as_ratio(column: str) -> Ratio:
    """Convert a column with two decimal places to an exact ratio."""
    return Ratio(to_cents(F.col(column)), F.lit(100))


def compute_axes(
    df: DataFrame, values: Sequence[Ratio | Column], bins: int
) -> list[Axis | None]:
    """Compute an axis for each value in one pass, or None for a value with no data.

    A ``Ratio`` is binned in exact arithmetic, a plain column in floating point.
    """
    bound_exprs = []
    for value in values:
        num, denom = value if isinstance(value, Ratio) else (value, F.lit(1))
        sort_key = num.cast("double") / denom
        bound_exprs += [
            agg(F.struct(num, denom), sort_key) for agg in (F.min_by, F.max_by)
        ]
    [bounds_row] = df.agg(*bound_exprs).collect()

    def build_axis(value: Ratio | Column, bounds: Sequence) -> Axis | None:
        if bounds[0] is None:
            return None
        low, high = (Fraction(num) / Fraction(denom) for num, denom in bounds)
        if isinstance(value, Ratio):
            bin_no = exact_equal_width_bin(*value, low, high, bins)
        else:
            bin_no = equal_width_bin(value, float(low), float(high), bins)
        return Axis(float(low), float(high - low), bins, bin_no)

    return [
        build_axis(value, bounds_row[2 * i : 2 * i + 2])
        for i, value in enumerate(values)
    ]


def histogram(
    df: DataFrame, value: Ratio | Column, weight: str, bins: int
) -> DataFrame:
    """Sum ``weight`` per equal-width bin, including empty bins.

    Expects a materialized DataFrame and a non-null ``value``.
    """
    [axis] = compute_axes(df, [value], bins)
    if axis is None:
        schema = f"bin_no int, bin_from double, bin_to double, {weight} bigint"
        return create_local_df(df.sparkSession, [], schema)
    bin_no = F.col("bin_no")
    return _sum_on_grid(df.select(axis.bin_no.alias("bin_no"), weight), bins).select(
        bin_no,
        axis.edge(bin_no).alias("bin_from"),
        axis.edge(bin_no + 1).alias("bin_to"),
        weight,
    )


def joint_histogram(
    df: DataFrame, values: dict[str, Ratio], weight: str, bins: int
) -> DataFrame:
    """Sum ``weight`` per non-empty cell of a multidimensional histogram over ``values``."""
    empty_axis = Axis(0.0, 0.0, bins, F.lit(0))
    axes = dict(
        zip(
            values,
            (a or empty_axis for a in compute_axes(df, [*values.values()], bins)),
        )
    )
    grouped = df.groupBy(
        *(axis.bin_no.alias(f"{name}_bin") for name, axis in axes.items())
    )
    return grouped.agg(F.sum(weight).alias(weight)).select(
        *(f"{name}_bin" for name in axes),
        *(
            axis.edge(F.col(f"{name}_bin")).alias(f"{name}_from")
            for name, axis in axes.items()
        ),
        weight,
    )


def kernel_density(
    df: DataFrame, value: Column, weight: str, num_points: int
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over the value's range.

    Each value contributes only to grid points within the kernel cutoff, which narrows as the data
    grows. The result is empty if there are fewer than two distinct values.
    """
    value = value.cast("double")
    weights = F.col(weight).cast("double")
    [(low, high, count, mean)] = df.agg(
        F.min(value),
        F.max(value),
        F.sum(weights),
        F.sum(weights * value) / F.sum(weights),
    ).collect()
    if low == high:
        return create_local_df(
            df.sparkSession, [], "point_no int, x double, density double"
        )
    [(sum_sq_deviations,)] = df.agg(F.sum(weights * (value - mean) ** 2)).collect()
    bandwidth = math.sqrt(sum_sq_deviations / (count - 1)) * count**-0.2

    steps = num_points - 1
    x = low + F.col("point_no") * (high - low) / steps
    nearest = F.round((value - low) * (steps / (high - low))).cast("int")
    radius = min(steps, math.ceil(_KERNEL_CUTOFF * bandwidth * steps / (high - low)))
    indices = F.sequence(
        F.greatest(nearest - radius, F.lit(0)), F.least(nearest + radius, F.lit(steps))
    )
    kernel = weights * F.exp(-0.5 * ((x - value) / bandwidth) ** 2)
    contributions = df.withColumn("point_no", F.explode(indices)).select(
        "point_no", kernel.alias("height")
    )
    norm_factor = count * bandwidth * math.sqrt(2 * math.pi)
    return _sum_on_grid(contributions, num_points).select(
        "point_no", x.alias("x"), (F.col("height") / norm_factor).alias("density")
    )


def _sum_on_grid(df: DataFrame, size: int) -> DataFrame:
    """Sum (index, value) rows per index from 0 to ``size - 1``, filling gaps with zero."""
    index_col, value_col = df.columns
    zeros = df.sparkSession.range(size, numPartitions=1).selectExpr("int(id)", "0")
    return df.union(zeros).groupBy(index_col).agg(F.sum(value_col).alias(value_col))


def count_persons_by_label(persons: DataFrame, *label_cols: str) -> DataFrame:
    """Count persons grouped by the label columns."""
    return persons.groupBy(*label_cols).agg(F.count("*").alias("persons"))


def value_counts(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the count and share of each non-null value per column, in one pass."""
    return (
        df.selectExpr(*columns, f"{weight} AS occurrences")
        .unpivot("occurrences", list(columns), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("share", share("occurrences", "column_name"))
    )


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation and exact five-number summary.

    Expects a materialized DataFrame.
    """
    probabilities = (0, *QUARTILES, 1)
    quantiles = exact_quantiles(df, columns, probabilities)
    [moments] = df.selectExpr(
        *(f"struct(count({c}), avg(double({c})), stddev_samp({c}))" for c in columns)
    ).collect()
    rows = (
        (
            column,
            *stats,
            *([*map(float, quantiles[column])] or [None] * len(probabilities)),
        )
        for column, stats in zip(columns, moments)
    )
    return create_local_df(
        df.sparkSession,
        rows,
        "measure string, observations bigint, mean_value double, std_dev double, "
        "min_value double, q25 double, q50 double, q75 double, max_value double",
    )
