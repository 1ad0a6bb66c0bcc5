"""Exact, weighted quantiles without a global sort.

Spark's ``percentile`` collects all distinct values in one task. This module instead builds a
fixed-size histogram in the first pass, and each later pass splits only the buckets that contain a
target position. Counts and days usually need one pass, and monetary amounts two.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (Decimal("0.25"), Decimal("0.5"), Decimal("0.75"))

Number = int | Decimal

# Buckets have unit width up to this magnitude and grow by 1/64 each beyond it, so all 38-digit
# numbers fit into fewer than 13,000 buckets. This is also the number of sub-buckets per split.
_RESOLUTION = 1024
_BUCKET_GROWTH = 1 / 64


class Bucket(NamedTuple):
    """The minimum, maximum and total weight of the values in a histogram bucket."""

    low: Number
    high: Number
    weight: Number


class ValueHistogram:
    """Histograms of integer or decimal columns, with buckets refined on demand.

    ``df`` is scanned once per pass, so it should be materialized rather than a long chain of joins.
    Nulls are ignored. ``weight`` names the column that holds each row's weight.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> None:
        self._values = (
            df.selectExpr(*columns, f"{weight or 1} AS weight")
            .unpivot("weight", list(columns), "measure", "value")
            .filter("value IS NOT NULL")
        )
        self._buckets: dict[str, list[Bucket]] = {column: [] for column in columns}
        self._count(_initial_bucket_id(F.col("value").cast("double")))

    def total(self, column: str) -> Number:
        """Return the total weight of a column's values."""
        return sum(bucket.weight for bucket in self._buckets[column])

    def locate(
        self, offsets: Mapping[str, Sequence[Number]], slack: Number = 0
    ) -> dict[str, list[Bucket]]:
        """For each column and offset, find the first bucket whose cumulative weight exceeds it.

        Every returned bucket either holds a single value or has a weight of at most ``slack``.
        """
        while True:
            target_buckets = {
                column: [self._passing(column, offset) for offset in column_offsets]
                for column, column_offsets in offsets.items()
            }
            coarse_buckets = {
                (column, bucket)
                for column, buckets in target_buckets.items()
                for bucket in buckets
                if bucket.low < bucket.high and bucket.weight > slack
            }
            if not coarse_buckets:
                return target_buckets
            self._split(sorted(coarse_buckets))

    def _passing(self, column: str, offset: Number) -> Bucket:
        cumulative_weight = 0
        for bucket in self._buckets[column]:
            cumulative_weight += bucket.weight
            if cumulative_weight > offset:
                return bucket
        raise ValueError(
            f"the values of {column} weigh {cumulative_weight}, no more than {offset}"
        )

    def _split(self, coarse_buckets: Sequence[tuple[str, Bucket]]) -> None:
        """Replace the given buckets with equal-width sub-buckets, all counted in one pass."""
        value, bucket_id_exprs = F.col("value"), []
        for index, (column, bucket) in enumerate(coarse_buckets):
            self._buckets[column].remove(bucket)
            in_bucket = (F.col("measure") == column) & value.between(
                bucket.low, bucket.high
            )
            fraction = (value - bucket.low).cast("double") / float(
                bucket.high - bucket.low
            )
            # The fraction is 1 at the upper bound, so space buckets 2 apart to avoid id collisions.
            bucket_id_exprs.append(
                F.when(in_bucket, F.floor((2 * index + fraction) * _RESOLUTION))
            )
        self._count(F.coalesce(*bucket_id_exprs))

    def _count(self, bucket_id: Column) -> None:
        bucket_stats_df = (
            self._values.withColumn("bucket", bucket_id)
            .filter("bucket IS NOT NULL")
            .groupBy("measure", "bucket")
            .agg(F.min("value"), F.max("value"), F.sum("weight"))
        )
        for measure, _, *stats in bucket_stats_df.collect():
            self._buckets[measure].append(Bucket(*stats))
        for buckets in self._buckets.values():
            buckets.sort()


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Number] = QUARTILES,
    weight: str | None = None,
) -> dict[str, list[Decimal]]:
    """Return each column's quantiles, interpolated linearly at position ``p * (n - 1)``.

    A column with no non-null values maps to an empty list.
    """
    histogram = ValueHistogram(df, columns, weight)
    positions = {
        column: [Decimal(p) * (count - 1) for p in probabilities] if count else []
        for column, count in zip(columns, map(histogram.total, columns))
    }
    neighbours = histogram.locate(
        {
            column: [
                round_func(position)
                for position in targets
                for round_func in (math.floor, math.ceil)
            ]
            for column, targets in positions.items()
        }
    )
    return {
        column: _interpolate(positions[column], neighbours[column])
        for column in columns
    }


def _initial_bucket_id(value: Column) -> Column:
    magnitude = F.abs(value)
    log_scaled = _RESOLUTION + F.ln(magnitude / _RESOLUTION) / _BUCKET_GROWTH
    return F.floor(
        F.when(magnitude <= _RESOLUTION, value).otherwise(F.signum(value) * log_scaled)
    )


def _interpolate(
    positions: Sequence[Decimal], neighbours: Sequence[Bucket]
) -> list[Decimal]:
    """Interpolate linearly at each position; ``neighbours`` alternates lower and upper buckets."""
    with localcontext(prec=60):
        return [
            lower.low + (upper.low - lower.low) * (position % 1)
            for position, lower, upper in zip(
                positions, neighbours[::2], neighbours[1::2]
            )
        ]
