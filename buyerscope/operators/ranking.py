"""Global running totals and rankings that avoid a single large partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import sum_or_zero
from buyerscope.runtime import materialize_as_parquet

_RANGE_ID_COLUMN = "range_no"


class RangePartitionedTable:
    """A table range-partitioned by a unique sort key into partitions of roughly equal size.

    Materializing the rows fixes the partition boundaries. A running total is then the cumulative
    sum within a partition plus the total of all preceding partitions. Since the boundaries use all
    of ``order_by``, even a skewed value shared by a third of the rows is spread over many tasks.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        sum_columns: Sequence[str],
        max_columns: Sequence[str] = (),
    ) -> None:
        self.rows = materialize_as_parquet(
            df.repartitionByRange(*order_by).withColumn(
                _RANGE_ID_COLUMN, F.spark_partition_id()
            )
        )
        self._order = order_by
        self._amounts = sum_columns
        partition_stats_df = self.rows.groupBy(_RANGE_ID_COLUMN).agg(
            *(sum_or_zero(column).alias(column) for column in sum_columns),
            *(F.max(column).alias(column) for column in max_columns),
        )
        self._subtotals = {
            row[_RANGE_ID_COLUMN]: row for row in partition_stats_df.collect()
        }

    @cached_property
    def _starts(self) -> dict[str, list[int | Decimal]]:
        """Prefix sums per summed column: each partition's starting offset, then the grand total."""
        subtotals = self._subtotals
        zero_totals = dict.fromkeys(self._amounts, 0)
        ordered_subtotals = [
            subtotals.get(i, zero_totals) for i in range(max(subtotals, default=0) + 1)
        ]
        return {
            column: list(
                accumulate((row[column] for row in ordered_subtotals), initial=0)
            )
            for column in self._amounts
        }

    def total(self, column: str) -> int | Decimal:
        """Return the grand total of one of the ``sum_columns``."""
        return self._starts[column][-1]

    def maximum(self, column: str) -> object:
        """Return the maximum of one of the ``max_columns``, computed in the same pass as the totals."""
        partition_maxima = (row[column] for row in self._subtotals.values())
        return max(
            (value for value in partition_maxima if value is not None), default=None
        )

    def with_running_totals(
        self, df: DataFrame, totals: Mapping[str, str]
    ) -> DataFrame:
        """Add running totals that include the current row; ``totals`` maps output to input columns.

        ``df`` must be ``self.rows``, optionally with additional columns.
        """
        window = Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*self._order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running_totals = {
            name: F.expr(
                f"array({', '.join(map(str, self._starts[column]))})[{_RANGE_ID_COLUMN}]"
            )
            + F.coalesce(F.sum(column).over(window), F.lit(0))
            for name, column in totals.items()
        }
        num_partitions = len(self._starts[self._amounts[0]]) - 1
        return (
            df.repartitionById(num_partitions, _RANGE_ID_COLUMN)
            .withColumns(running_totals)
            .drop(_RANGE_ID_COLUMN)
        )


def with_rank(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based ``list_rank`` row number to a small summary DataFrame."""
    return summary_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("list_rank"), "*"
    )


def top(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their rank. Each task emits at most ``n`` rows."""
    return with_rank(df.orderBy(*order_by).limit(n), *order_by)
