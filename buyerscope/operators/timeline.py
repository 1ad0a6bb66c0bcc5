"""Gap-filled time series of monthly purchase volume per label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns
from buyerscope.functions.aggregates import FACT_ROWS, fact_rows
from buyerscope.functions.dates import month_range
from buyerscope.sources.schemas import PERSON


def build_label_timeline(
    monthly: DataFrame, labels: DataFrame, label_columns: Mapping[str, str]
) -> DataFrame:
    """Count the fact rows of labelled persons per label and month, filling missing months with 0.

    ``monthly`` holds ``fact_rows`` per person and ``order_month``. ``labels`` has one row per
    person, and ``label_columns`` maps each ``label_kind`` to its column in ``labels``.
    """
    counts = (
        monthly.selectExpr(PERSON, "order_month AS month", FACT_ROWS)
        .filter("month IS NOT NULL")
        .join(labels.select(PERSON, *to_aliased_columns(label_columns)), PERSON)
        .unpivot(["month", FACT_ROWS], list(label_columns), "label_kind", "label")
        .groupBy("label_kind", "label", "month")
        .agg(fact_rows())
    )
    return _fill_missing_months(counts, "label_kind", "label")


def _fill_missing_months(counts: DataFrame, *series_keys: str) -> DataFrame:
    """Zero-fill gaps in each series by exploding its rows over the adjacent missing months."""
    window = Window.partitionBy(*series_keys).orderBy("month")
    is_first = F.lag("month").over(window).isNull()
    fill_bounds = {
        "start": F.when(is_first, F.col("first_month")).otherwise(F.col("month")),
        "until": F.coalesce(
            F.add_months(F.lead("month").over(window), -1), "last_month"
        ),
    }
    return (
        counts.selectExpr(
            "*", "min(month) OVER () first_month", "max(month) OVER () last_month"
        )
        .withColumns(fill_bounds)
        .withColumn("covered", F.explode(month_range("start", "until")))
        .selectExpr(
            *series_keys,
            "last_day(covered) AS month_end",
            f"IF(covered = month, {FACT_ROWS}, 0) AS {FACT_ROWS}",
        )
    )
