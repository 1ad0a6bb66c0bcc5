"""Business reports on locations, products, timing, reviews and repeat purchases.

Each report takes facts aggregated by ``Facts.per_order``. Docstrings list any required grouping
columns and sums. A finer grain gives the same result unless the docstring requires one row per
order. ``customer_key`` is the column that identifies a customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import (
    FACT_ROWS,
    to_cents,
    fact_mean,
    fact_rows,
    pearson,
    rounded_fact_mean,
    row_mean,
    sum_or_zero,
)
from buyerscope.functions.bins import INTEGER_DECIMAL_TYPE, label_at_index
from buyerscope.functions.dates import SEASONS, delivery_days, order_month, season_index
from buyerscope.operators.quantiles import QUARTILES, exact_quantiles
from buyerscope.operators.ranking import with_rank, top
from buyerscope.sources.schemas import CATEGORY, CUSTOMER, PERSON, PURCHASED
from buyerscope.sources.tables import Tables

# The marketplace's two metropolitan cities, as spelled in the source data.
LARGE_CITIES = ("sao paulo", "rio de janeiro")

LISTING_COLUMNS = ("product_id", "product_photos_qty", "product_description_lenght")


def _with_delivery_days_sum(groups: DataFrame) -> DataFrame:
    return groups.withColumn("delivery_days_sum", delivery_days() * F.col(FACT_ROWS))


def _mean_delivery_days() -> Column:
    return fact_mean("delivery_days").alias("mean_delivery_days")


def _mean_score() -> Column:
    return fact_mean("review_score").alias("mean_score")


def _weekday() -> Column:
    return F.weekday(PURCHASED).alias("day_of_week")


def _compute_mean_rows_per_customer(
    customers: DataFrame, group_column: str
) -> DataFrame:
    return customers.groupBy(group_column).agg(
        F.count("*").alias("customers"), F.avg(FACT_ROWS).alias("mean_rows")
    )


def _compute_repeat_share(
    groups: DataFrame, label: Column, customer_key: str
) -> DataFrame:
    """Compute the fact row count and repeat-customer share per value of a low-cardinality label."""
    counts = groups.groupBy(label, customer_key).agg(fact_rows())
    is_repeat = F.sum(FACT_ROWS).over(Window.partitionBy(customer_key)) > 1
    return (
        counts.withColumn("repeat_rows", is_repeat.cast("int") * F.col(FACT_ROWS))
        .groupBy(counts.columns[0])
        .agg(
            fact_rows(), (F.sum("repeat_rows") / F.sum(FACT_ROWS)).alias("repeat_share")
        )
    )


def city_group(large_cities: Sequence[str] = LARGE_CITIES) -> Column:
    """Classify the customer's city as "Large City" or "Other City"."""
    is_large = F.col("customer_city").isin(*large_cities)
    return F.when(is_large, "Large City").otherwise("Other City").alias("city_group")


def rank_locations_by_volume(groups: DataFrame, top_n: int) -> DataFrame:
    """Rank states, cities and city-state pairs by fact row count."""
    by_volume = Window.partitionBy("place_kind").orderBy(F.desc(FACT_ROWS), "place")
    return (
        groups.groupBy(
            F.col("customer_state").alias("state"), F.col("customer_city").alias("city")
        )
        .agg(fact_rows())
        .withColumn("city_state", F.concat_ws(", ", "city", "state"))
        .unpivot(FACT_ROWS, ["state", "city", "city_state"], "place_kind", "place")
        .groupBy("place_kind", "place")
        .agg(fact_rows())
        .select(
            "place_kind",
            F.row_number().over(by_volume).alias("list_rank"),
            "place",
            FACT_ROWS,
        )
        # Spark pushes the rank limit down to each task, ahead of the window's shuffle.
        .filter(F.col("list_rank") <= top_n)
    )


def compute_top_city_metrics(groups: DataFrame, top_n: int) -> DataFrame:
    """Compute means for the top cities. Requires ``payment_value`` and ``freight_value`` sums."""
    means = (
        fact_mean("payment_value").alias("mean_payment"),
        fact_mean("freight_value").alias("mean_freight"),
        _mean_delivery_days(),
    )
    cities = (
        _with_delivery_days_sum(groups)
        .groupBy("customer_city")
        .agg(fact_rows(), *means)
    )
    return top(cities, top_n, F.desc(FACT_ROWS), "customer_city")


def rank_cities_by_delivery_time(groups: DataFrame, top_n: int) -> DataFrame:
    """Rank cities by mean delivery days, slowest first, regardless of volume."""
    cities = (
        _with_delivery_days_sum(groups)
        .groupBy("customer_city")
        .agg(fact_rows(), _mean_delivery_days())
    )
    return top(cities, top_n, F.desc("mean_delivery_days"), "customer_city")


def compute_city_group_frequency(
    groups: DataFrame,
    customer_key: str = CUSTOMER,
    large_cities: Sequence[str] = LARGE_CITIES,
) -> DataFrame:
    """Compare mean fact rows per customer inside and outside the large cities."""
    customers = groups.groupBy(city_group(large_cities), customer_key).agg(fact_rows())
    return _compute_mean_rows_per_customer(customers, "city_group")


def compute_seller_state_rating(groups: DataFrame) -> DataFrame:
    """Compute the mean review score per seller state, ranked by volume.

    Requires grouping by ``seller_state`` and the ``review_score`` sum.
    """
    states = groups.groupBy("seller_state").agg(fact_rows(), _mean_score())
    return with_rank(states, F.desc(FACT_ROWS), "seller_state").select(
        "seller_state", "list_rank", FACT_ROWS, "mean_score"
    )


def rank_top_categories(groups: DataFrame, top_n: int, volume: Column) -> DataFrame:
    """Rank categories by the aliased aggregate ``volume``.

    Requires one row per order and category.
    """
    categories = groups.groupBy(F.col(CATEGORY).alias("category")).agg(volume)
    return top(categories, top_n, F.desc(categories.columns[1]), "category")


def compute_category_delivery_score(groups: DataFrame, top_n: int) -> DataFrame:
    """Compute the mean delivery days and review score per category.

    The ``top_n`` categories by volume are also ranked by delivery time, slowest first. Requires
    grouping by ``product_category_name`` and the ``review_score`` sum.
    """
    category = "product_category_name"
    aggregates = (fact_rows(), _mean_delivery_days(), _mean_score())
    categories = _with_delivery_days_sum(groups).groupBy(category).agg(*aggregates)
    by_delivery_time = Window.partitionBy("is_busy").orderBy(
        F.desc("mean_delivery_days"), category
    )
    return (
        with_rank(categories, F.desc(FACT_ROWS), category)
        .withColumn("is_busy", F.col("list_rank") <= top_n)
        .withColumn(
            "slow_rank", F.when(F.col("is_busy"), F.row_number().over(by_delivery_time))
        )
        .drop("list_rank", "is_busy")
    )


def correlate_listings_with_orders(groups: DataFrame) -> DataFrame:
    """Correlate photo count and description length with sales.

    Requires one row per order and ``LISTING_COLUMNS``.
    """
    products = groups.groupBy(*LISTING_COLUMNS).agg(
        F.count("*").alias("orders"), fact_rows()
    )
    return products.agg(
        F.count("*").alias("product_count"),
        pearson("product_photos_qty", "orders").alias("photos_correlation"),
        pearson("product_description_lenght", FACT_ROWS).alias(
            "description_correlation"
        ),
    )


def monthly_volume(groups: DataFrame) -> DataFrame:
    """Count fact rows per calendar month, omitting empty months."""
    months = groups.groupBy(order_month("month_start")).agg(fact_rows())
    return months.selectExpr(
        "month_start",
        "year(month_start) AS order_year",
        "month(month_start) AS order_month",
        FACT_ROWS,
    )


def compute_hourly_volume(groups: DataFrame) -> DataFrame:
    """Count fact rows per hour of the day."""
    return groups.groupBy(F.hour(PURCHASED).alias("order_hour")).agg(fact_rows())


def compute_weekday_volume(groups: DataFrame) -> DataFrame:
    """Count fact rows per weekday, where Monday is 0."""
    return groups.groupBy(_weekday()).agg(fact_rows())


def compute_monthly_volume_per_person(groups: DataFrame) -> DataFrame:
    """Divide each month's fact row count by the number of distinct persons across all months."""
    # Counting each person only in their first month gives the distinct count without a second pass.
    is_first_month = (
        F.row_number().over(Window.partitionBy(PERSON).orderBy("month_end")) == 1
    )
    return (
        groups.filter(F.col(PURCHASED).isNotNull())
        .groupBy(PERSON, F.last_day(PURCHASED).alias("month_end"))
        .agg(fact_rows())
        .withColumn("is_first", is_first_month)
        .groupBy("month_end")
        .agg(fact_rows(), F.count_if("is_first").alias("newcomers"))
        .selectExpr("month_end", FACT_ROWS, "sum(newcomers) OVER () AS all_persons")
        .withColumn("rows_per_person", F.col(FACT_ROWS) / F.col("all_persons"))
    )


def score_by_month(groups: DataFrame) -> DataFrame:
    """Compute the mean review score per month of the year. Requires the ``review_score`` sum."""
    return groups.groupBy(F.month(PURCHASED).alias("order_month")).agg(
        fact_rows(), _mean_score()
    )


def score_by_season(groups: DataFrame) -> DataFrame:
    """Compute the mean review score per season. Requires the ``review_score`` sum."""
    seasons = groups.groupBy(season_index(PURCHASED).alias("season_order"))
    season_name = label_at_index(F.col("season_order") - 1, SEASONS).alias("season")
    return seasons.agg(fact_rows(), _mean_score()).select(season_name, "*")


def rank_features_by_correlation(matrix: DataFrame, target: str) -> DataFrame:
    """Rank the other features of a correlation matrix by their correlation with ``target``."""
    is_driver = (F.col("feature_a") == target) & (F.col("feature_b") != target)
    # Round so that equal correlations tie despite floating-point noise.
    sort_key = F.round("correlation", 12).desc_nulls_last()
    rank = F.row_number().over(
        Window.partitionBy(is_driver).orderBy(sort_key, "feature_b")
    )
    return matrix.withColumn("driver_rank", F.when(is_driver, rank))


def compute_delivery_and_price_by_score(groups: DataFrame) -> DataFrame:
    """Compute the mean delivery days and price per review score, rounded to two decimals.

    Requires grouping by ``review_score`` and the ``price`` sum.
    """
    return (
        _with_delivery_days_sum(groups)
        .groupBy("review_score")
        .agg(
            fact_rows(),
            rounded_fact_mean("delivery_days").alias("mean_delivery_days"),
            rounded_fact_mean("price").alias("mean_price"),
        )
    )


def correlate_basket_size_with_score(orders: DataFrame) -> DataFrame:
    """Correlate an order's fact row count with its mean review score.

    Requires one row per order and the ``review_score`` sum.
    """
    return orders.withColumn("score", row_mean("review_score")).agg(
        F.count("*").alias("order_count"),
        pearson(FACT_ROWS, "score").alias("correlation"),
    )


def compute_frequency_by_order_status(
    groups: DataFrame, customer_key: str = CUSTOMER, status: str = "delivered"
) -> DataFrame:
    """Compare mean fact rows between customers with and without an order in ``status``."""
    has_status = F.bool_or(F.col("order_status") == status).alias("has_delivered")
    customers = groups.groupBy(customer_key).agg(has_status, fact_rows())
    return _compute_mean_rows_per_customer(customers, "has_delivered")


def purchases_vs_reviewing(tables: Tables) -> DataFrame:
    """Correlate a person's order count with whether they left any review score.

    Uses the source tables because cleaning would drop persons who never left one.
    """
    reviewed = (
        tables["order_reviews"]
        .filter("review_score IS NOT NULL")
        .select("order_id")
        .distinct()
    )
    persons = (
        tables["shop_orders"]
        .join(tables["shop_customers"].filter(F.col(PERSON).isNotNull()), CUSTOMER)
        .join(reviewed.withColumn("scored", F.lit(1)), "order_id", "left")
        .groupBy(PERSON)
        .agg(
            F.count("*").alias("purchases"),
            F.expr("coalesce(max(scored), 0) AS scored"),
        )
    )
    return persons.agg(
        F.count("*").alias("persons"),
        sum_or_zero("scored").alias("reviewers"),
        pearson("purchases", "scored").alias("correlation"),
    )


def compute_repeat_share_by_weekday(
    groups: DataFrame, customer_key: str = CUSTOMER
) -> DataFrame:
    """Compute each weekday's share of rows from customers with more than one fact row."""
    return _compute_repeat_share(groups, _weekday(), customer_key)


def repeat_by_price_band(groups: DataFrame, customer_key: str = CUSTOMER) -> DataFrame:
    """Compare the repeat-customer share below the median price with the share at or above it.

    Requires materialized input grouped by ``price``.
    """
    medians = exact_quantiles(groups, ["price"], QUARTILES[1:2], FACT_ROWS)["price"]
    median = F.lit(next(iter(medians), None))
    band = (
        F.when(F.col("price") < median, "Cheap")
        .otherwise("Expensive")
        .alias("price_band")
    )
    return _compute_repeat_share(groups, band, customer_key).select(
        "price_band",
        median.cast("double").alias("median_price"),
        FACT_ROWS,
        "repeat_share",
    )


def compute_delivery_by_repeat_status(
    groups: DataFrame, customer_key: str = CUSTOMER
) -> DataFrame:
    """Compare mean delivery days between customers with one fact row and those with several."""
    return (
        _with_delivery_days_sum(groups)
        .groupBy(customer_key)
        .agg(fact_rows(), F.sum("delivery_days_sum").alias("delivery_days_sum"))
        .groupBy((F.col(FACT_ROWS) > 1).alias("is_repeat"))
        .agg(fact_rows(), _mean_delivery_days())
    )


def compute_mean_payment(groups: DataFrame, label: Column | str) -> DataFrame:
    """Compute the mean payment per value of ``label``. Requires the ``payment_value`` sum."""
    return groups.groupBy(label).agg(
        fact_rows(), fact_mean("payment_value").alias("mean_payment")
    )


def compute_lifetime_values(
    orders: DataFrame, customer_key: str = CUSTOMER
) -> DataFrame:
    """Compute each customer's lifetime value as order count times mean price.

    Requires one row per order and the ``price`` sum. ``ltv_cents / fact_rows`` represents the same
    value as an exact fraction, in cents.
    """
    return (
        orders.groupBy(customer_key)
        .agg(
            F.count("*").alias("num_orders"),
            fact_mean("price").alias("avg_price"),
            (
                to_cents(F.sum("price_sum")).cast(INTEGER_DECIMAL_TYPE) * F.count("*")
            ).alias("ltv_cents"),
            fact_rows(),
        )
        .withColumn("ltv", F.expr("num_orders * avg_price"))
    )
