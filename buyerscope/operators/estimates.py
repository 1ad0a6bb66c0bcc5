"""Approximations with known error, for customer bases where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import FACT_ROWS, fact_rows
from buyerscope.functions.bins import count_edges_below, label_at_index
from buyerscope.functions.dates import elapsed_days, order_month
from buyerscope.operators.quantiles import ValueHistogram
from buyerscope.operators.rfm import MEASURES
from buyerscope.operators.segments import ABC_CLASSES, SegmentRules
from buyerscope.sources.schemas import PERSON

# Indexed by Spark's grouping id for (month, state).
_GRAINS = ("month_state", "month", "state", "total")


def approx_quartile_edges(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the quartiles of ``rfm.compute_value_metrics`` in one pass.

    The relative rank error is 1 / ``accuracy``. Recency decreases as the last purchase time
    increases, so its edges are derived from the purchase time quartiles in reverse order.
    """
    ascending = "array(0.25D, 0.5D, 0.75D)"
    descending = "array(0.75D, 0.5D, 0.25D)"
    quartiles = metrics.selectExpr(
        "count(*) AS persons",
        "max(last_purchase) AS as_of",
        f"percentile_approx(last_purchase, {descending}, {accuracy}) AS last_purchase",
        f"percentile_approx(double(frequency), {ascending}, {accuracy}) AS frequency",
        f"percentile_approx(double(monetary), {ascending}, {accuracy}) AS monetary",
        "array(1, 2, 3) AS quartile",
    )
    return (
        quartiles.selectExpr(
            "persons",
            "as_of",
            "inline(arrays_zip(quartile, last_purchase, frequency, monetary))",
        )
        .withColumn("recency", elapsed_days("last_purchase", "as_of") + 1.0)
        .unpivot(["quartile", "persons"], list(MEASURES), "measure", "edge")
        .select("measure", "quartile", "persons", "edge")
    )


def threshold_abc_classes(
    spend: DataFrame,
    percentages: Sequence[int] = SegmentRules.abc_percentages,
    tolerance: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Assign ABC classes by ``monetary`` thresholds, without sorting or shuffling person rows.

    Expects ``spend`` to be materialized. The thresholds are within ``tolerance`` percentage points
    of revenue of the exact cutoffs.
    """
    sort_key = -F.col("monetary")
    histogram = ValueHistogram(
        spend.withColumn("position", sort_key), ["position"], "monetary"
    )
    revenue = histogram.total("position")
    if revenue <= 0:
        return spend.withColumn("abc_class", F.lit(ABC_CLASSES[-1]))
    cutoffs = {"position": [revenue * percentage / 100 for percentage in percentages]}
    cutoff_buckets = histogram.locate(cutoffs, slack=revenue * tolerance / 100)[
        "position"
    ]
    class_index = count_edges_below(
        sort_key, [bucket.high for bucket in cutoff_buckets]
    )
    return spend.withColumn("abc_class", label_at_index(class_index, ABC_CLASSES))


def approx_active_persons(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct buyers per month and state, including all roll-ups.

    One HyperLogLog sketch is built per (month, state) and merged for the coarser grains. With the
    default of 2^14 registers the standard error is 0.8%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(PERSON), precision_bits).alias("sketch")
    return (
        orders.groupBy(order_month("month"), "customer_state")
        .agg(fact_rows(), sketch)
        .cube("month", "customer_state")
        .agg(
            F.grouping_id().cast("int").alias("grain"),
            fact_rows(),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("persons"),
        )
        .select(
            label_at_index(F.col("grain"), _GRAINS).alias("grain"),
            F.date_format("month", "yyyy-MM").alias("purchase_month"),
            "customer_state",
            FACT_ROWS,
            "persons",
        )
        .fillna("all")
    )
