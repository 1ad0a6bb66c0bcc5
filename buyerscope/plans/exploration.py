"""Exploratory analysis jobs: distributions over all uncleaned fact rows of known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.frames import union_all
from buyerscope.functions.aggregates import FACT_ROWS, share
from buyerscope.operators import prices, quality, reports
from buyerscope.operators.distributions import value_counts
from buyerscope.operators.facts import uncleaned_facts
from buyerscope.plans.inputs import read_uncleaned_facts
from buyerscope.runtime import run_concurrently, materialize_as_parquet
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import CATEGORY, FACT_TABLES, PERSON, PURCHASED
from buyerscope.sources.tables import Marketplace

_LINE_LABELS = ("payment_type", "seller_state", CATEGORY)


def price_histogram(spark: SparkSession, input_dir: str, bins: int = 50) -> DataFrame:
    """Compute item price histograms on linear and log scales.

    Returns the uncleaned fact row count for each scale and equal-width bin, including empty bins.
    """
    grouped_df = read_uncleaned_facts(spark, input_dir).per_order(by=["price"])
    return prices.price_histograms(prices.price_counts(grouped_df), bins)


def price_density(spark: SparkSession, input_dir: str, points: int = 200) -> DataFrame:
    """Compute Gaussian kernel density estimates of item prices on linear and log scales.

    Returns one row per scale and evenly spaced evaluation point, using all uncleaned fact rows.
    """
    grouped_df = read_uncleaned_facts(spark, input_dir).per_order(by=["price"])
    return prices.price_densities(prices.price_counts(grouped_df), points)


def category_distributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count purchases by payment type, customer state, seller state and product category.

    Returns one row per column and value, with its share of the uncleaned fact rows where that
    column is not null.
    """
    facts = read_uncleaned_facts(spark, input_dir, catalogue=True)
    return _count_labels(facts.per_order(by=_LINE_LABELS))


def purchase_dynamics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean purchases per customer by month to track growth in activity.

    Returns one row per month with a purchase. The month's uncleaned fact row count is divided by
    the all-time customer count, not by the number of customers active that month.
    """
    return reports.compute_monthly_volume_per_person(
        read_uncleaned_facts(spark, input_dir).per_order()
    )


def review_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the frequency distribution of review scores.

    Returns one row per score, with its uncleaned fact row count and its share of all scored rows.
    """
    return _count_scores(
        read_uncleaned_facts(spark, input_dir).per_order(by=["review_score"])
    )


def eda_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all exploratory analyses on a single join and write the results as one table.

    Each row is one ``item`` of the chart identified by ``section`` and ``subject``. ``position`` is
    its coordinate on a numeric axis. ``value`` is a share, a density or fact rows per customer.
    """
    tables = Marketplace(spark, input_dir).require(*FACT_TABLES)
    group_cols = ["price", "review_score", *_LINE_LABELS]
    chart_cols = [*group_cols, PERSON, PURCHASED, "customer_state"]
    facts = uncleaned_facts(
        quality.tables_to_presence_flags(tables, keep=chart_cols), catalogue=True
    )
    joined_df = facts.per_order(*quality.NULL_PROFILE_INPUT, by=group_cols)
    grouped_df = materialize_as_parquet(
        quality.to_presence_flags(joined_df, ["order_id", "customer_id"])
    )
    counts = prices.price_counts(grouped_df)
    histograms, densities = run_concurrently(
        spark,
        lambda: prices.price_histograms(counts),
        lambda: prices.price_densities(counts),
    )
    sections = [
        _format_section(
            "missing_values",
            quality.count_fact_nulls(grouped_df),
            subject="'null_share'",
            item="column_name",
            fact_rows="null_rows",
            value="null_share",
        ),
        _format_section(
            "price_histogram",
            histograms.withColumn("share", share(FACT_ROWS, "measure")),
            subject="measure",
            item="bin_no",
            position="bin_from",
        ),
        _format_section(
            "price_density",
            densities,
            subject="measure",
            item="point_no",
            position="x",
            fact_rows="NULL",
            value="density",
        ),
        _format_section(
            "distribution",
            _count_labels(grouped_df),
            subject="column_name",
            item="column_value",
        ),
        _format_section(
            "distribution",
            _count_scores(grouped_df),
            subject="'review_score'",
            item="review_score",
        ),
        _format_section(
            "activity",
            reports.compute_monthly_volume_per_person(grouped_df),
            subject="'rows_per_person'",
            item="month_end",
            value="rows_per_person",
        ),
    ]
    return JobOutput(spark, output_dir, "eda_report").write_table(
        "report", union_all(sections)
    )


def _count_labels(grouped_df: DataFrame) -> DataFrame:
    counts = value_counts(grouped_df, ["customer_state", *_LINE_LABELS], FACT_ROWS)
    return counts.withColumnRenamed("occurrences", FACT_ROWS)


def _count_scores(grouped_df: DataFrame) -> DataFrame:
    counts = value_counts(
        grouped_df.filter("review_score IS NOT NULL"), ["review_score"], FACT_ROWS
    )
    return counts.drop("column_name").toDF("review_score", FACT_ROWS, "share")


def _format_section(
    name: str,
    df: DataFrame,
    *,
    subject: str,
    item: str,
    position: str = "NULL",
    fact_rows: str = FACT_ROWS,
    value: str = "share",
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS section",
        f"{subject} AS subject",
        f"string({item}) AS item",
        f"double({position}) AS position",
        f"bigint({fact_rows}) AS fact_rows",
        f"{value} AS value",
    )
