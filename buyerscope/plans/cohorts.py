"""Cohort analysis jobs: monthly retention overall, by state and by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import cohorts, estimates, rfm
from buyerscope.operators.facts import purchases
from buyerscope.operators.measures import total
from buyerscope.operators.recommendations import recommend_products
from buyerscope.operators.repeat_buying import estimate_repeat_purchase_curve
from buyerscope.operators.segments import segment_metrics
from buyerscope.plans.inputs import read_clean_facts
from buyerscope.sources.outputs import JobOutput, safe_folder_name
from buyerscope.sources.schemas import FACT_TABLES
from buyerscope.sources.tables import InputError, Marketplace


def cohort_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    Writes and returns one row per cohort and ``cohort_index`` (calendar months since the cohort
    month) with at least one purchase. ``retention`` is the share of the cohort active that month.
    """
    orders = read_clean_facts(spark, input_dir).per_order()
    output = JobOutput(spark, output_dir, "cohort_retention")
    return output.write_table("retention", cohorts.overall_retention(orders))


def cohort_retention_by_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cohort retention per customer state and write it partitioned by state.

    Cohorts are based on a customer's first purchase in any state, so customers who move can make a
    state's retention null or greater than 1. States with a single cohort index are uninformative
    and are excluded.
    """
    orders = read_clean_facts(spark, input_dir).per_order()
    retention = cohorts.regional_retention(orders, "customer_state")
    # Partition directory names must be sanitized, so the data files also keep the original state.
    output_df = retention.withColumn("state", safe_folder_name("customer_state"))
    output = JobOutput(spark, output_dir, "cohort_retention_by_state")
    return output.write_table("retention", output_df, partition_by=["state"]).drop(
        "state"
    )


def cohort_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reshape cohort counts and retention into matrices for heatmaps.

    Returns one row per cohort, with arrays covering all observed cohort indexes. Cells with no
    active customers are null.
    """
    active_months = cohorts.active_months(
        read_clean_facts(spark, input_dir).per_order()
    )
    return cohorts.to_cohort_matrix(cohorts.cohort_counts(active_months))


def cohort_matrix_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reshape each state's cohort counts and retention into matrices for regional heatmaps.

    Returns one row per state and cohort in ``cohort_retention_by_state``, with arrays covering the
    state's cohort indexes. Retention is relative to the state's first index, and is null for
    cohorts with no active customers at that index.
    """
    retention = cohorts.regional_retention(
        read_clean_facts(spark, input_dir).per_order(), "customer_state"
    )
    return cohorts.to_cohort_matrix(retention, "customer_state")


def cohort_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's active months and cohort, for drilling down into a cohort cell."""
    return cohorts.with_cohort(
        cohorts.active_months(read_clean_facts(spark, input_dir).per_order())
    )


def cohort_retention_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cohort retention for each ABC/XYZ segment.

    Returns one row per segment, cohort and cohort index. Segments are based on each customer's
    full purchase history.
    """
    orders = read_clean_facts(spark, input_dir).per_order(*rfm.VALUE_INPUT)
    customers = segment_metrics(
        rfm.compute_value_metrics(orders, further=[cohorts.buying_months()])
    )
    counts = cohorts.cohort_counts_from_month_lists(customers, "segment")
    return cohorts.with_retention(counts, "segment").drop("cohort_size")


def cohort_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cumulative revenue per cohort member to measure the value of an acquired customer.

    Returns one row per cohort and month with a purchase. Each distinct payment is counted once. As
    in ``cohort_retention``, only orders with clean facts are included.
    """
    orders = (
        read_clean_facts(spark, input_dir)
        .distinct_payments()
        .per_order(total("payment_value"))
    )
    return cohorts.cumulative_revenue(orders)


def repeat_purchase_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the time from first to repeat purchase, to help choose a churn threshold.

    Returns one row per duration, in calendar days, at which a customer repurchased or was censored.
    Includes all orders with a purchase timestamp, even those not yet delivered or reviewed.
    """
    return estimate_repeat_purchase_curve(purchases(Marketplace(spark, input_dir)))


def approx_active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct active customers by month, by state, by both and overall.

    Returns one row per group and ``grain``; rolled-up columns are set to ``all``. Fact row counts
    are exact, while customer counts come from sketches with a standard error of 0.8%.
    """
    return estimates.approx_active_persons(
        read_clean_facts(spark, input_dir).per_order()
    )


def product_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, length: int = 5
) -> DataFrame:
    """Recommend products to each customer based on what similar customers have bought.

    Writes and returns up to ``length`` rows per customer in the clean facts. Products are ranked by
    buyer count among peers (customers with the same cohort and favourite category), then by overall
    buyer count. Products the customer has already ordered are excluded, even if that order is
    incomplete.
    """
    if length < 1:
        raise InputError("the length of a list must be at least 1")
    recommendations = recommend_products(
        Marketplace(spark, input_dir).require(*FACT_TABLES), length
    )
    output = JobOutput(spark, output_dir, "product_recommendations")
    return output.write_table("recommendations", recommendations)
