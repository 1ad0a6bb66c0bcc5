"""Monthly cohort analysis: group persons by first purchase month and track their retention.

Orders are reduced to one row per person and month before any window function runs, so partition
size does not grow with a person's order count. A cell is a (cohort month, cohort index) pair, and
windows over cells process at most one row per pair of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import union_all
from buyerscope.functions.dates import month_diff, order_month
from buyerscope.sources.schemas import MONEY_TOTAL, PERSON

CELL = ("cohort_month", "cohort_index")


def active_months(orders_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each person's distinct purchase months, per combination of ``group_cols``."""
    return orders_df.select(PERSON, *group_cols, order_month()).distinct()


def with_cohort(months_df: DataFrame) -> DataFrame:
    """Add each person's first purchase month, and the months since then, to ``active_months``."""
    first_month = F.min("order_month").over(Window.partitionBy(PERSON))
    return months_df.withColumn("cohort_month", first_month).withColumn(
        "cohort_index", month_diff("cohort_month", "order_month")
    )


def cohort_counts(months_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count persons per cohort cell from ``active_months``. Empty cells are omitted."""
    return (
        with_cohort(months_df)
        .groupBy(*group_cols, *CELL)
        .agg(F.count("*").alias("persons"))
    )


def buying_months() -> Column:
    """Collect a person's distinct purchase months into an array bounded by the date range."""
    return F.collect_set(order_month()).alias("buying_months")


def cohort_counts_from_month_lists(
    persons_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Like ``cohort_counts``, but from one row per person with a ``buying_months`` array."""
    return (
        persons_df.withColumn("cohort_month", F.array_min("buying_months"))
        .withColumn("order_month", F.explode("buying_months"))
        .withColumn("cohort_index", month_diff("cohort_month", "order_month"))
        .groupBy(*group_cols, *CELL)
        .agg(F.count("*").alias("persons"))
    )


def cohort_count_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute per-cell count deltas from merging incoming active months into the existing ones."""
    months_df = (
        union_all(
            [existing_df.withColumn("known_month", F.col("order_month")), incoming_df]
        )
        .groupBy(PERSON, "order_month")
        .agg(F.max("known_month").alias("known_month"))
    )
    person_window = f"OVER (PARTITION BY {PERSON})"
    return (
        months_df.selectExpr(
            "order_month",
            f"min(order_month) {person_window} AS now",
            f"IF(known_month IS NULL, NULL, min(known_month) {person_window}) AS before",
        )
        .selectExpr(
            "order_month", "stack(2, now, 1, before, -1) AS (cohort_month, persons)"
        )
        .filter("cohort_month IS NOT NULL")
        .groupBy(
            "cohort_month",
            month_diff("cohort_month", "order_month").alias("cohort_index"),
        )
        .agg(F.sum("persons").alias("persons"))
    )


def with_retention(
    counts_df: DataFrame, *group_cols: str, base_index: Column | int = 0
) -> DataFrame:
    """Add retention: each cell's count over ``cohort_size``, the cohort's count at ``base_index``."""
    base_count = F.when(F.col("cohort_index") == base_index, F.col("persons"))
    cohort_size = F.max(base_count).over(
        Window.partitionBy(*group_cols, "cohort_month")
    )
    return counts_df.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("persons / cohort_size")
    )


def overall_retention(orders_df: DataFrame) -> DataFrame:
    """Return the person count, cohort size and retention rate of every non-empty cell."""
    return with_retention(cohort_counts(active_months(orders_df)))


def regional_retention(orders_df: DataFrame, region_col: str) -> DataFrame:
    """Return retention per region, excluding regions with a single cohort index.

    Persons keep their overall cohort when they change region. Each region therefore uses its own
    lowest cohort index as the baseline, and its retention can be null or above 1.
    """
    region_window = Window.partitionBy(region_col)
    counts_df = cohort_counts(
        active_months(orders_df, region_col), region_col
    ).withColumns(
        {
            "lowest": F.min("cohort_index").over(region_window),
            "highest": F.max("cohort_index").over(region_window),
        }
    )
    retention_df = with_retention(
        counts_df.filter("lowest < highest"), region_col, base_index=F.col("lowest")
    )
    return retention_df.select(region_col, *CELL, "persons", "retention")


def cumulative_revenue(orders_df: DataFrame) -> DataFrame:
    """Return each cell's revenue and the cumulative revenue per cohort member up to that month.

    ``orders_df`` must include the ``payment_value_sum`` column.
    """
    months_df = orders_df.groupBy(PERSON, order_month()).agg(
        F.sum("payment_value_sum").alias("paid")
    )
    revenue = F.sum("paid").cast(MONEY_TOTAL).alias("revenue")
    cells_df = (
        with_cohort(months_df)
        .groupBy(*CELL)
        .agg(F.count("*").alias("persons"), revenue)
    )
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    value_per_person = (running_revenue.cast("double") / F.col("cohort_size")).alias(
        "value_per_person"
    )
    return with_retention(cells_df).select(
        *CELL, "persons", "cohort_size", "revenue", value_per_person
    )


def to_cohort_matrix(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot each cohort into arrays aligned on its group's cohort indexes; empty cells are null."""
    cells = F.expr(
        "map_from_entries(collect_list(struct(cohort_index, persons))) AS cells"
    )
    group_indexes = F.collect_list(F.map_keys("cells")).over(
        Window.partitionBy(*group_cols)
    )
    return (
        counts_df.groupBy(*group_cols, "cohort_month")
        .agg(cells)
        .withColumn(
            "cohort_indexes", F.array_sort(F.array_distinct(F.flatten(group_indexes)))
        )
        .withColumn(
            "persons", F.expr("transform(cohort_indexes, index -> cells[index])")
        )
        .withColumn(
            "retention", F.expr("transform(persons, cell -> cell / persons[0])")
        )
        .drop("cells")
    )
