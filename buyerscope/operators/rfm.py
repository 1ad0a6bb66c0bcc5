"""Recency, frequency and monetary (RFM) scores, and the churn-risk band derived from them.

There are two scoring methods, and they often disagree.

* *Activity* counts orders and products and ranks them from 1 to 4, recent buyers highest.
* *Value* counts fact rows, sums payments and bins them from 0 to 3. Its recency bin rises with the
  time since the last purchase, so its high-risk band indicates new customers with low spend so far.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns
from buyerscope.functions.aggregates import FACT_ROWS, sum_or_zero
from buyerscope.functions.bins import Edge, count_edges_below, label_at_index
from buyerscope.functions.dates import elapsed_days, timestamp_ntz_literal
from buyerscope.operators.facts import Facts
from buyerscope.operators.measures import filled, sum_of_squares, total
from buyerscope.operators.quantiles import QUARTILES, exact_quantiles
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import MONEY_TOTAL, PERSON, PURCHASED

MEASURES = ("recency", "frequency", "monetary")
RANKS = ("r_rank", "f_rank", "m_rank")
BINS = ("r_quartile", "f_quartile", "m_quartile")

# Recency, frequency and monetary weights (0.5, 0.3, 0.2), in tenths so that ties are exact.
WEIGHTS = (5, 3, 2)

# Ordered by ascending score; the corresponding risk codes are 3, 2 and 1.
RISK_BANDS = ("high", "medium", "low")
RISK_CODES = (1, 2, 3)

# The measures each method requires from ``Facts.per_order``.
ACTIVITY_INPUT = (filled("product_id"),)
VALUE_INPUT = (total("payment_value"), sum_of_squares("payment_value"))

_VALUE_METRICS = {
    "last_purchase": f"max(IF({FACT_ROWS} > 0, {PURCHASED}, NULL))",
    "frequency": f"sum({FACT_ROWS})",
    "order_count": f"count_if({FACT_ROWS} > 0)",
    "monetary": f"CAST(sum(payment_value_sum) AS {MONEY_TOTAL})",
    "payment_count": f"sum({FACT_ROWS})",
    "payment_squares": "sum(payment_value_squares)",
}


def activity_aggregates(before: datetime | None = None) -> list[Column]:
    """Return aggregates for the last purchase time, order count and product count.

    If ``before`` is given, only earlier purchases are included.
    """

    def apply_cutoff(column: str) -> Column:
        return (
            F.when(F.col(PURCHASED) < timestamp_ntz_literal(before), F.col(column))
            if before
            else F.col(column)
        )

    return [
        F.max(apply_cutoff(PURCHASED)).alias("last_purchase"),
        F.count(apply_cutoff("order_id")).alias("frequency"),
        sum_or_zero(apply_cutoff("product_id_count")).alias("monetary"),
    ]


def compute_activity_metrics(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``activity_aggregates`` per person and ``keys``."""
    return orders.groupBy(PERSON, *keys).agg(*activity_aggregates())


def compute_value_metrics(
    orders: DataFrame, *keys: Column | str, further: Sequence[Column] = ()
) -> DataFrame:
    """Compute last purchase, fact row and order counts and payment moments per person and ``keys``.

    Orders without fact rows, as in ``marked_facts``, contribute only to the ``further`` aggregates.
    """
    return orders.groupBy(PERSON, *keys).agg(
        *to_aliased_columns(_VALUE_METRICS), *further
    )


def merge_value_metrics(parts: DataFrame, further: Sequence[Column] = ()) -> DataFrame:
    """Merge partial ``compute_value_metrics`` results per person, for the metrics in ``parts``."""
    merge_exprs = {
        name: (
            f"max({name})"
            if name == "last_purchase"
            else f"CAST(sum({name}) AS {dtype})"
        )
        for name, dtype in parts.dtypes
        if name in _VALUE_METRICS
    }
    return parts.groupBy(PERSON).agg(*to_aliased_columns(merge_exprs), *further)


def with_recency(
    persons: DataFrame, first_day: int, as_of: datetime | None = None
) -> DataFrame:
    """Add ``recency``: whole days from the last purchase to ``as_of``, offset by ``first_day``.

    ``as_of`` defaults to the latest purchase across all persons.
    """
    if as_of is None:
        [(as_of,)] = persons.agg(F.max("last_purchase")).collect()
    return (
        persons.withColumn("as_of", timestamp_ntz_literal(as_of))
        .withColumn("recency", elapsed_days("last_purchase", "as_of") + first_day)
        .drop("as_of")
    )


def quartile_ranks(
    values: Sequence[Column], quartiles: Mapping[str, Sequence[Edge]]
) -> list[Column]:
    """Rank recency, frequency and monetary from 1 to 4. Null recency (no purchases) gets rank 1."""
    recency_bin, frequency_bin, monetary_bin = (
        count_edges_below(value, quartiles[measure])
        for measure, value in zip(MEASURES, values)
    )
    return [
        F.when(values[0].isNull(), 1).otherwise(4 - recency_bin),
        frequency_bin + 1,
        monetary_bin + 1,
    ]


def score_in_tenths(
    parts: Sequence[Column], weights: Sequence[int] = WEIGHTS
) -> Column:
    """Return the weighted sum of the three ranks or bins, in tenths."""
    return sum(
        (part * weight for part, weight in zip(parts, weights, strict=True)), F.lit(0)
    )


def risk_band(score: Column, quartiles: Sequence[Edge]) -> Column:
    """Return the ``RISK_BANDS`` index: bottom quartile (0), middle half (1) or top quartile (2)."""
    return count_edges_below(score, quartiles[::2])


def _with_risk(
    persons: DataFrame, parts: Sequence[str], weights: Sequence[int]
) -> DataFrame:
    scored = persons.withColumn(
        "tenths", score_in_tenths([F.col(p) for p in parts], weights)
    )
    band_index = risk_band(
        F.col("tenths"), exact_quantiles(scored, ["tenths"])["tenths"]
    )
    return scored.withColumns(
        {
            "rfm_weighted": F.col("tenths") / 10,
            "churn_risk": label_at_index(band_index, RISK_BANDS),
            "risk_code": len(RISK_BANDS) - band_index,
        }
    ).drop("tenths")


def score_activity_metrics(
    metrics: DataFrame, weights: Sequence[int] = WEIGHTS, as_of: datetime | None = None
) -> DataFrame:
    """Add recency, ranks, RFM code (e.g. ``'411'``) and risk to materialized activity metrics."""
    persons = with_recency(metrics, first_day=0, as_of=as_of)
    ranks = quartile_ranks(
        [F.col(m) for m in MEASURES], exact_quantiles(persons, MEASURES)
    )
    persons = persons.withColumns(dict(zip(RANKS, ranks)))
    return _with_risk(
        persons.withColumn("rfm_code", F.concat_ws("", *RANKS)), RANKS, weights
    )


def score_value_metrics(
    metrics: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    as_of: datetime | None = None,
    reverse_recency: bool = False,
) -> DataFrame:
    """Add recency, quartile bins, their sum and risk to materialized value metrics.

    Duplicate bin edges are dropped. ``reverse_recency`` scores recent buyers highest.
    """
    persons = with_recency(metrics, first_day=1, as_of=as_of)
    quantiles = exact_quantiles(persons, MEASURES, (0, *QUARTILES, 1))
    inner_edges = {
        measure: sorted({edge for edge in edges if edges[0] < edge < edges[-1]})
        for measure, edges in quantiles.items()
    }
    bins = [
        count_edges_below(F.col(measure), inner_edges[measure]) for measure in MEASURES
    ]
    if reverse_recency:
        bins[0] = len(inner_edges["recency"]) - bins[0]
    persons = persons.withColumns(dict(zip(BINS, bins)))
    return _with_risk(
        persons.withColumn("rfm_score", F.expr(" + ".join(BINS))), BINS, weights
    )


def compute_activity_risk(
    facts: Facts, weights: Sequence[int] = WEIGHTS, as_of: datetime | None = None
) -> DataFrame:
    """Score every person in ``facts`` using the activity method."""
    metrics = compute_activity_metrics(facts.per_order(*ACTIVITY_INPUT))
    return score_activity_metrics(materialize_as_parquet(metrics), weights, as_of)


def compute_value_risk(facts: Facts) -> DataFrame:
    """Score every person in ``facts`` using the value method."""
    metrics = compute_value_metrics(facts.per_order(*VALUE_INPUT)).drop(
        "payment_squares"
    )
    return score_value_metrics(materialize_as_parquet(metrics))


def derive_activity_metrics(
    metrics: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Derive activity metrics from the value metrics of clean facts, avoiding a second join."""
    return metrics.select(
        *passthrough_columns,
        "last_purchase",
        F.col("order_count").alias("frequency"),
        F.col("payment_count").alias("monetary"),
    )
