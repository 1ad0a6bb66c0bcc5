"""Point-in-time churn-risk bands, their monthly transitions and repeat purchase rates.

A person's metrics change only in months with a purchase, so only those months are materialized.
Each row is exploded over the following months and partially aggregated in the task that reads it.
The person-month table is never shuffled, and no per-month job is needed. Months without purchases
change no band and are forward-filled in the result, so an outlier date adds no scoring work.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.functions.bins import label_at_index
from buyerscope.functions.dates import (
    elapsed_days,
    timestamp_ntz_literal,
    month_range,
    order_month,
)
from buyerscope.operators import rfm
from buyerscope.operators.distributions import count_persons_by_label
from buyerscope.runtime import materialize
from buyerscope.sources.schemas import PERSON, PURCHASED, TIME

NEW_CUSTOMER_BAND = "new"


def risk_migration(orders: DataFrame) -> DataFrame:
    """Count persons per month end, previous band and current band, using the activity method."""
    history = materialize(_purchase_history(orders))
    # These tables have at most one row per calendar month, regardless of the number of persons.
    latest_purchases = (
        history.groupBy("since").agg(F.max("state.last_purchase")).collect()
    )
    calendar = create_local_df(
        orders.sparkSession, latest_purchases, f"month date, as_of {TIME}"
    )
    states = _expand_to_months(history, [month for month, _ in latest_purchases])
    baselines = materialize(
        _monthly_baselines(states.join(F.broadcast(calendar), "month"))
    )
    scored = (
        states.join(F.broadcast(baselines), "month")
        .transform(_with_score, "score", "state", "standard")
        .transform(_with_score, "score_before", "state_before", "standard_before")
        .select("month", "quiet_until", "score", "score_before")
    )
    return _count_transitions(count_persons_by_label(scored, *scored.columns))


def return_rates(
    orders: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the repeat purchase rate per churn-risk band.

    Bands use ``orders`` before ``cutoff``; repeat buyers have ``purchases`` at or after it.
    """
    persons = orders.groupBy(PERSON).agg(*rfm.activity_aggregates(before=cutoff))
    later_buyers = (
        purchases.filter(F.col(PURCHASED) >= timestamp_ntz_literal(cutoff))
        .select(PERSON)
        .distinct()
    )
    cohort = materialize(
        persons.filter("frequency > 0")
        .join(later_buyers.withColumn("returned", F.lit(True)), PERSON, "left")
        .drop(PERSON)
    )
    return (
        rfm.score_activity_metrics(cohort)
        .groupBy("churn_risk")
        .agg(F.count("*").alias("persons"), F.count_if("returned").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("persons"))
    )


def _purchase_history(orders: DataFrame) -> DataFrame:
    """Return cumulative metrics per person and purchase month.

    Each row also carries the person's previous metrics and next purchase month.
    """
    window = Window.partitionBy(PERSON).orderBy("since")
    state = F.struct(
        "last_purchase",
        F.sum("frequency").over(window).alias("frequency"),
        F.sum("monetary").over(window).alias("monetary"),
    )
    return (
        rfm.compute_activity_metrics(orders, order_month("since"))
        .withColumn("state", state)
        .select(
            "since",
            "state",
            F.lag("state").over(window).alias("earlier_state"),
            F.lead("since", default=date.max).over(window).alias("next_purchase"),
        )
    )


def _expand_to_months(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Explode each state into one row for each of the ``months`` in its validity interval."""
    valid_months = F.filter(
        F.lit([month.isoformat() for month in months]).cast("array<date>"),
        lambda month: (month >= F.col("since")) & (month < F.col("next_purchase")),
    )
    previous_state = F.expr("IF(month = since, earlier_state, state)")
    return history.withColumn("month", F.explode(valid_months)).withColumn(
        "state_before", previous_state
    )


def _monthly_baselines(states: DataFrame) -> DataFrame:
    """Compute each month's scoring baseline: its latest purchase time and RFM quartiles.

    Each row also carries the previous baseline and the last month the current one is valid for.
    """
    recency = elapsed_days("state.last_purchase", "as_of").alias("recency")
    metrics = states.select(
        "month", "as_of", recency, "state.frequency", "state.monetary"
    )
    quartiles = (_quartiles(measure).alias(measure) for measure in rfm.MEASURES)
    window = Window.orderBy("month")
    return (
        count_persons_by_label(metrics, *metrics.columns)
        .groupBy("month")
        .agg(F.struct(F.max("as_of").alias("as_of"), *quartiles).alias("standard"))
        .withColumns(
            {
                "standard_before": F.lag("standard").over(window),
                "quiet_until": F.add_months(F.lead("month").over(window), -1),
            }
        )
    )


def _count_transitions(scores: DataFrame) -> DataFrame:
    """Aggregate score-pair counts into band transitions, forward-filling months with no orders."""
    # Excluding new persons, each month's population is exactly that of the previous month.
    for score_col, band_col in (
        ("score_before", "previous_risk"),
        ("score", "churn_risk"),
    ):
        edges_col = f"{score_col}_quartiles"
        scores = scores.withColumn(
            edges_col, _quartiles(score_col).over(Window.partitionBy("month"))
        )
        band_index = rfm.risk_band(F.col(score_col), _unpack_quartiles(edges_col))
        scores = scores.withColumn(band_col, label_at_index(band_index, rfm.RISK_BANDS))
    valid_months = month_range("month", F.coalesce("quiet_until", "month"))
    return (
        scores.fillna({"previous_risk": NEW_CUSTOMER_BAND})
        .withColumn("covered", F.explode(valid_months))
        .withColumn(
            "previous_risk", F.expr("IF(covered = month, previous_risk, churn_risk)")
        )
        .groupBy(
            F.last_day("covered").alias("month_end"), "previous_risk", "churn_risk"
        )
        .agg(F.sum("persons").alias("persons"))
    )


def _quartiles(column: str) -> Column:
    # Days, order counts, product counts and scores have low cardinality, which bounds memory use.
    return F.percentile(column, [0.25, 0.5, 0.75], F.col("persons"))


def _unpack_quartiles(column: str) -> list[Column]:
    return [F.col(column)[i] for i in range(3)]


def _with_score(states: DataFrame, score: str, state: str, standard: str) -> DataFrame:
    """Score ``state`` against the monthly baseline in ``standard``; null if the state is null."""
    recency = elapsed_days(f"{state}.last_purchase", f"{standard}.as_of")
    metric_cols = [
        F.col("recency"),
        F.col(f"{state}.frequency"),
        F.col(f"{state}.monetary"),
    ]
    quartiles = {
        measure: _unpack_quartiles(f"{standard}.{measure}") for measure in rfm.MEASURES
    }
    score_tenths = rfm.score_in_tenths(rfm.quartile_ranks(metric_cols, quartiles))
    return states.withColumn("recency", recency).withColumn(score, score_tenths)
