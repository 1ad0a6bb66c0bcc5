"""Business reports on the clean facts. Counts and means are over fact rows unless stated otherwise.

A *customer* here is a ``customer_id``, which is mostly unique per order, and a *repeat* customer
is one with more than one fact row. Pass ``key="customer_unique_id"`` to report by person instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import FACT_ROWS, to_cents, fact_rows
from buyerscope.operators import reports
from buyerscope.operators.correlation import DELIVERY_TIME, fact_correlations
from buyerscope.operators.distributions import (
    Ratio,
    kernel_density,
    histogram,
    joint_histogram,
    money_as_ratio,
)
from buyerscope.operators.measures import total
from buyerscope.plans.inputs import read_clean_facts
from buyerscope.runtime import materialize
from buyerscope.sources.schemas import CATEGORY, CUSTOMER, PURCHASED
from buyerscope.sources.tables import Marketplace

REVIEW_FEATURES = (
    "review_score",
    DELIVERY_TIME,
    "price",
    "freight_value",
    "payment_value",
    "payment_installments",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def top_locations(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Rank the top states, cities and city-state pairs by volume.

    Returns three rankings, identified by ``place_kind``. The city ranking groups cities with the
    same name across states.
    """
    return reports.rank_locations_by_volume(
        read_clean_facts(spark, input_dir).per_order(), count
    )


def top_city_metrics(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Compute mean payment, freight and delivery time for the highest-volume cities.

    Returns one ranked row per city. Delivery time is in whole days since the purchase.
    """
    orders = read_clean_facts(spark, input_dir).per_order(
        total("payment_value"), total("freight_value")
    )
    return reports.compute_top_city_metrics(orders, count)


def slowest_cities(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Rank the cities with the longest mean delivery time.

    Returns one row per city. No minimum volume applies, so check ``fact_rows`` for the sample size.
    """
    return reports.rank_cities_by_delivery_time(
        read_clean_facts(spark, input_dir).per_order(), count
    )


def city_group_frequency(
    spark: SparkSession,
    input_dir: str,
    key: str = CUSTOMER,
    large_cities: Sequence[str] = reports.LARGE_CITIES,
) -> DataFrame:
    """Compare purchase frequency between customers in the large cities and elsewhere.

    Returns one row per city group, with the mean number of fact rows per customer.
    """
    return reports.compute_city_group_frequency(
        read_clean_facts(spark, input_dir).per_order(), key, large_cities
    )


def seller_state_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare review scores by seller state, ordered by descending volume."""
    order_groups = read_clean_facts(spark, input_dir).per_order(
        total("review_score"), by=["seller_state"]
    )
    return reports.compute_seller_state_rating(order_groups)


def top_categories(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Rank the top categories by order count.

    Returns one row per English category name. An order counts once in each of its categories.
    """
    order_groups = read_clean_facts(spark, input_dir).per_order(by=[CATEGORY])
    return reports.rank_top_categories(
        order_groups, count, F.count("*").alias("order_count")
    )


def top_categories_in_city(
    spark: SparkSession,
    input_dir: str,
    city: str = reports.LARGE_CITIES[0],
    count: int = 10,
) -> DataFrame:
    """Rank the top categories in one city by fact row count."""
    order_groups = read_clean_facts(spark, input_dir).per_order(by=[CATEGORY])
    return reports.rank_top_categories(
        order_groups.filter(F.col("customer_city") == city), count, fact_rows()
    )


def category_delivery_score(
    spark: SparkSession, input_dir: str, busiest: int = 20
) -> DataFrame:
    """Compare delivery time and review score by category.

    Returns one row per untranslated category. ``slow_rank`` ranks the top ``busiest`` categories
    by volume from slowest to fastest delivery, and is null for the rest.
    """
    facts = read_clean_facts(spark, input_dir)
    order_groups = facts.per_order(total("review_score"), by=["product_category_name"])
    return reports.compute_category_delivery_score(order_groups, busiest)


def listing_vs_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate product photo count and description length with sales.

    Returns a single row with two correlations over the products sold: photo count with order
    count, and description length with fact row count.
    """
    order_groups = read_clean_facts(spark, input_dir).per_order(
        by=reports.LISTING_COLUMNS
    )
    return reports.correlate_listings_with_orders(order_groups)


def price_vs_freight(spark: SparkSession, input_dir: str, bins: int = 50) -> DataFrame:
    """Compute a two-dimensional histogram of price and freight charge.

    Returns one row per non-empty bin, with its lower edges. Replaces a scatter plot of all rows.
    """
    amount_cols = ["price", "freight_value"]
    pair_counts = (
        read_clean_facts(spark, input_dir)
        .per_order(by=amount_cols)
        .groupBy(*amount_cols)
        .agg(fact_rows())
    )
    axes = {
        "price": money_as_ratio("price"),
        "freight": money_as_ratio("freight_value"),
    }
    return joint_histogram(materialize(pair_counts), axes, FACT_ROWS, bins)


def monthly_orders(
    spark: SparkSession, input_dir: str, years: Sequence[int] = ()
) -> DataFrame:
    """Compute purchase volume per month, optionally filtered to ``years``."""
    orders = read_clean_facts(spark, input_dir).per_order()
    return reports.monthly_volume(
        orders.filter(F.year(PURCHASED).isin(*years)) if years else orders
    )


def orders_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute purchase volume by hour of day.

    Returns one row per hour (0 to 23) that has a purchase, in the marketplace's local time.
    """
    return reports.compute_hourly_volume(read_clean_facts(spark, input_dir).per_order())


def orders_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute purchase volume by day of week.

    Returns one row per weekday that has a purchase, from Monday (0) to Sunday (6).
    """
    return reports.compute_weekday_volume(
        read_clean_facts(spark, input_dir).per_order()
    )


def score_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare review scores by purchase month.

    Returns one row per calendar month, aggregated across all years.
    """
    return reports.score_by_month(
        read_clean_facts(spark, input_dir).per_order(total("review_score"))
    )


def score_by_season(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare review scores by purchase season.

    Returns one row per season, aggregated across all years. Winter is December to February.
    """
    return reports.score_by_season(
        read_clean_facts(spark, input_dir).per_order(total("review_score"))
    )


def review_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of score, delivery time, amounts and product attributes.

    Returns one row per ordered pair of the 13 features. ``driver_rank`` ranks the pairs whose first
    feature is the review score, from the most positive correlation to the most negative.
    """
    corr_matrix = fact_correlations(read_clean_facts(spark, input_dir), REVIEW_FEATURES)
    return reports.rank_features_by_correlation(corr_matrix, "review_score")


def delivery_and_price_by_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare delivery time and price by review score.

    Returns one row per score, with mean delivery days and mean price rounded to two decimals.
    """
    order_groups = read_clean_facts(spark, input_dir).per_order(
        total("price"), by=["review_score"]
    )
    return reports.compute_delivery_and_price_by_score(order_groups)


def basket_size_vs_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate basket size with review score.

    Returns a single row with the correlation between fact row count and mean score per order.
    """
    orders = read_clean_facts(spark, input_dir).per_order(total("review_score"))
    return reports.correlate_basket_size_with_score(orders)


def reviewer_frequency(
    spark: SparkSession, input_dir: str, key: str = CUSTOMER
) -> DataFrame:
    """Compare customers with and without a delivered order, used as a proxy for a review.

    Returns one row per group, with the mean number of fact rows per customer.
    """
    return reports.compute_frequency_by_order_status(
        read_clean_facts(spark, input_dir).per_order(), key
    )


def purchases_vs_reviewing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate a person's purchase frequency with whether they left a review.

    Returns a single row with the correlation over all persons with an order. Reads the uncleaned
    tables, since cleaning removes every order without a review.
    """
    return reports.purchases_vs_reviewing(Marketplace(spark, input_dir))


def repeat_by_weekday(
    spark: SparkSession, input_dir: str, key: str = CUSTOMER
) -> DataFrame:
    """Compute the repeat-customer share of purchases by day of week.

    Returns one row per weekday (Monday is 0), with the share of fact rows from repeat customers.
    """
    return reports.compute_repeat_share_by_weekday(
        read_clean_facts(spark, input_dir).per_order(), key
    )


def delivery_by_repeat(
    spark: SparkSession, input_dir: str, key: str = CUSTOMER
) -> DataFrame:
    """Compare delivery time between repeat and non-repeat customers.

    Returns one row per group, with its mean delivery days.
    """
    return reports.compute_delivery_by_repeat_status(
        read_clean_facts(spark, input_dir).per_order(), key
    )


def repeat_by_price_band(
    spark: SparkSession, input_dir: str, key: str = CUSTOMER
) -> DataFrame:
    """Compute the repeat-customer share of purchases by price band.

    Returns one row per band: ``Cheap`` for prices below the exact median, otherwise ``Expensive``.
    """
    order_groups = read_clean_facts(spark, input_dir).per_order(by=["price"])
    purchases = materialize(order_groups.select(key, "price", FACT_ROWS))
    return reports.repeat_by_price_band(purchases, key)


def payment_type_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean payment value by payment type.

    Returns one row per type. A payment counts once for every item and review of its order.
    """
    order_groups = read_clean_facts(spark, input_dir).per_order(
        total("payment_value"), by=["payment_type"]
    )
    return reports.compute_mean_payment(order_groups, "payment_type")


def customer_ltv(spark: SparkSession, input_dir: str, key: str = CUSTOMER) -> DataFrame:
    """Estimate each customer's lifetime value (LTV) as order count times mean price.

    Returns one row per customer. Freight and payment values are not included.
    """
    ltv_df = reports.compute_lifetime_values(
        read_clean_facts(spark, input_dir).per_order(total("price")), key
    )
    return ltv_df.select(key, "num_orders", "avg_price", "ltv")


def ltv_histogram(spark: SparkSession, input_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of customer lifetime value.

    Returns one row per equal-width bin of the values in ``customer_ltv``, including empty bins.
    """
    exact_ltv = Ratio(F.col("ltv_cents"), to_cents(F.col(FACT_ROWS)))
    return histogram(
        _count_customers_per_ltv(spark, input_dir), exact_ltv, "customers", bins
    )


def ltv_density(spark: SparkSession, input_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of lifetime value, to overlay on the histogram."""
    return kernel_density(
        _count_customers_per_ltv(spark, input_dir), F.col("ltv"), "customers", points
    )


def _count_customers_per_ltv(spark: SparkSession, input_dir: str) -> DataFrame:
    ltv_df = reports.compute_lifetime_values(
        read_clean_facts(spark, input_dir).per_order(total("price"))
    )
    grouped_by_ltv = ltv_df.groupBy("ltv", "ltv_cents", FACT_ROWS)
    return materialize(grouped_by_ltv.agg(F.count("*").alias("customers")))
