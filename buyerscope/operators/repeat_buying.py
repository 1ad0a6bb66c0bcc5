"""Survival analysis of the time from first purchase to repeat purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import sum_or_zero
from buyerscope.sources.schemas import PERSON, PURCHASED


def estimate_repeat_purchase_curve(orders_df: DataFrame) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by days since first purchase (Kaplan-Meier).

    Persons with no repeat purchase are right-censored: they count as at risk (``waiting``) only
    while observed, so a growing shop's many recent first-time buyers do not bias the rate downward.
    """
    descending_window = Window.orderBy(F.desc("days"))
    ascending_window = Window.orderBy("days")
    survival = F.product(1 - F.col("returned") / F.col("waiting")).over(
        ascending_window
    )
    return (
        _count_repurchase_intervals(orders_df)
        .withColumn("waiting", F.sum("persons").over(descending_window))
        .select("days", "waiting", "returned", (1 - survival).alias("returned_share"))
    )


def _count_repurchase_intervals(orders_df: DataFrame) -> DataFrame:
    """Count persons by days from first to second purchase date, or to the end of the data if censored.

    Orders are deduplicated by person and purchase date. The result has one row per duration in days.
    """
    person_window = Window.partitionBy(PERSON).orderBy("day")
    purchase_days_df = (
        orders_df.filter(F.col(PURCHASED).isNotNull())
        .select(PERSON, F.to_date(PURCHASED).alias("day"))
        .distinct()
        .withColumn("is_first", F.row_number().over(person_window) == 1)
        .withColumn("gap", F.datediff(F.lead("day").over(person_window), "day"))
    )
    has_next_purchase = F.col("gap").isNotNull()
    observed_days = F.datediff(F.max("last_day").over(Window.partitionBy()), "last_day")
    return (
        purchase_days_df.groupBy(
            "gap", F.when(~has_next_purchase, F.col("day")).alias("last_day")
        )
        .agg(F.count_if("is_first").alias("persons"))
        .withColumn("days", F.coalesce("gap", observed_days))
        .filter("persons > 0")
        .groupBy("days")
        .agg(
            F.sum("persons").alias("persons"),
            sum_or_zero(F.when(has_next_purchase, F.col("persons"))).alias("returned"),
        )
    )
