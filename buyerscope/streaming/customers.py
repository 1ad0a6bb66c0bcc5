"""Streaming jobs that join incoming rows to static tables and merge them into result tables.

Each stream snapshots the static data it needs to its output folder on the first run, so a restart
uses the same data. The snapshots and result tables are bucketed by their join keys: a micro-batch
reads only the relevant buckets, and only the batch itself is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import FACT_ROWS
from buyerscope.functions.dates import order_month
from buyerscope.models.classifiers import PREDICTED
from buyerscope.operators import cohorts, rfm
from buyerscope.operators.facts import SourceFacts, clean_facts, filter_complete_rows
from buyerscope.operators.measures import Measure
from buyerscope.operators.profiles import PROFILE_INPUT, aggregate_profiles
from buyerscope.operators.segments import payment_deviation
from buyerscope.plans.churn import saved_network
from buyerscope.runtime import run_concurrently
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import (
    CATEGORY,
    FACT_TABLES,
    MONEY_TOTAL,
    PAYMENTS,
    PERSON,
    PURCHASED,
    TIME,
)
from buyerscope.sources.tables import Marketplace
from buyerscope.streaming.arrivals import FileStreamSource

UNLABELLED = "unlabelled"

_MONTHLY_COLUMNS = {
    "month_start": "date",
    "churn_risk": "string",
    "order_count": "bigint",
}
_ACTIVITY_COLUMNS = {PERSON: "string", "order_month": "date"}
_COHORT_COLUMNS = {"cohort_month": "date", "cohort_index": "int", "persons": "bigint"}
_METRIC_COLUMNS = {
    PERSON: "string",
    "last_purchase": TIME,
    "payment_count": "bigint",
    "monetary": MONEY_TOTAL,
    "payment_squares": "decimal(38,4)",
}
_SCORE_COLUMNS = {
    "order_id": "string",
    PERSON: "string",
    FACT_ROWS: "bigint",
    PREDICTED: "int",
}


def stream_monthly_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Incrementally update monthly order counts per churn-risk band.

    All orders with a purchase timestamp are counted. Bands match ``customer_segments`` as of the
    stream's first run; orders from customers without a band are counted as ``unlabelled``.
    """
    tables = Marketplace(spark, input_dir)
    output = JobOutput(spark, output_dir, "stream_monthly_orders")
    risk_lookup = output.bucketed_once(
        "customer_risk", "customer_id", lambda: _build_customer_risk_lookup(tables)
    )
    *keys, count_column = _MONTHLY_COLUMNS
    counts = KeyedTable(spark, output.path("counts"), _MONTHLY_COLUMNS, keys, buckets=1)

    def process_batch(orders_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            risk_lookup.join_to(orders_df.filter(F.col(PURCHASED).isNotNull()), "left")
            .fillna({"churn_risk": UNLABELLED})
            .groupBy(order_month("month_start"), "churn_risk")
            .agg(F.count("*").alias(count_column))
        )
        counts.merge(deltas_df, _make_sum_aggregator(keys, count_column), batch_id)

    arrivals.run(arrivals.read(spark, input_dir, "shop_orders"), process_batch, output)
    return counts.read()


def stream_cohort_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Incrementally update cohort counts; a late order can move a customer to an earlier cohort.

    Each batch retracts its customers' previous contributions to the counts and adds the new ones.
    """
    output = JobOutput(spark, output_dir, "stream_cohort_counts")
    join_order_facts = _make_order_fact_joiner(Marketplace(spark, input_dir), output)
    activity = KeyedTable(
        spark, output.path("activity"), _ACTIVITY_COLUMNS, [*_ACTIVITY_COLUMNS]
    )
    counts = KeyedTable(
        spark, output.path("counts"), _COHORT_COLUMNS, cohorts.CELL, buckets=1
    )

    def process_batch(orders_df: DataFrame, batch_id: int) -> None:
        incoming_df = activity.upsert(
            cohorts.active_months(join_order_facts(orders_df)), batch_id
        )
        previous_df = activity.matching(incoming_df, before=batch_id)
        deltas_df = cohorts.cohort_count_deltas(previous_df, incoming_df)
        counts.merge(deltas_df, _make_sum_aggregator(cohorts.CELL, "persons"), batch_id)

    arrivals.run(arrivals.read(spark, input_dir, "shop_orders"), process_batch, output)
    return counts.read().filter("persons > 0")


def stream_rfm_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Incrementally update each customer's RFM metrics from the payments stream.

    Last purchase, fact row count, total spend and payment standard deviation match
    ``customer_segments`` over the rows processed so far.
    """
    output = JobOutput(spark, output_dir, "stream_rfm_metrics")
    tables = Marketplace(spark, input_dir)
    orders = output.bucketed_once(
        "orders", "order_id", lambda: _count_facts_per_payment(tables)
    )
    metrics = KeyedTable(spark, output.path("persons"), _METRIC_COLUMNS, [PERSON])

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        facts_df = orders.join_to(
            filter_complete_rows(payments_df, PAYMENTS)
        ).selectExpr(
            "*",
            f"payment_value * {FACT_ROWS} AS payment_value_sum",
            f"payment_value * payment_value * {FACT_ROWS} AS payment_value_squares",
        )
        metrics.merge(
            rfm.compute_value_metrics(facts_df), rfm.merge_value_metrics, batch_id
        )

    arrivals.run(arrivals.read(spark, input_dir, PAYMENTS), process_batch, output)
    return metrics.read().select(
        PERSON,
        "last_purchase",
        F.col("payment_count").alias("frequency"),
        "monetary",
        payment_deviation().alias("std_dev"),
    )


def stream_churn_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict customer churn risk from each incoming order independently, using a saved model.

    If ``model_dir`` is omitted, the first run trains and saves a neural network. The stream itself
    only runs inference.
    """
    output = JobOutput(spark, output_dir, "stream_churn_scoring")
    model, join_order_facts = run_concurrently(
        spark,
        lambda: saved_network(input_dir, output, model_dir),
        lambda: _make_order_fact_joiner(
            Marketplace(spark, input_dir), output, PROFILE_INPUT, [CATEGORY]
        ),
    )
    scores = KeyedTable(spark, output.path("predictions"), _SCORE_COLUMNS, ["order_id"])

    def process_batch(orders_df: DataFrame, batch_id: int) -> None:
        scores.upsert(
            model.predict(
                aggregate_profiles(join_order_facts(orders_df), ["order_id", PERSON])
            ),
            batch_id,
        )

    arrivals.run(arrivals.read(spark, input_dir, "shop_orders"), process_batch, output)
    return scores.read()


def _load_static_facts(tables: Marketplace) -> SourceFacts:
    return clean_facts(tables.require(*FACT_TABLES))


def _build_customer_risk_lookup(tables: Marketplace) -> DataFrame:
    risk_df = rfm.compute_value_risk(_load_static_facts(tables))
    return (
        tables["shop_customers"]
        .join(risk_df, PERSON)
        .select("customer_id", "churn_risk")
    )


def _count_facts_per_payment(tables: Marketplace) -> DataFrame:
    orders_df = _load_static_facts(tables).without(PAYMENTS).per_order()
    return orders_df.select("order_id", PERSON, PURCHASED, FACT_ROWS)


def _make_order_fact_joiner(
    tables: Marketplace,
    output: JobOutput,
    measures: Sequence[Measure] = (),
    group_by: Sequence[str] = (),
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins incoming orders to their cleaned facts, aggregated per order."""
    order_lines, customers = run_concurrently(
        output.spark,
        lambda: output.bucketed_once(
            "order_lines",
            "order_id",
            lambda: _load_static_facts(tables).per_order_id(*measures, by=group_by),
        ),
        lambda: output.bucketed_once(
            "customers", "customer_id", lambda: _load_static_facts(tables).customers
        ),
    )

    def join_order_facts(orders_df: DataFrame) -> DataFrame:
        complete_df = filter_complete_rows(orders_df, "shop_orders")
        return customers.join_to(complete_df).join(
            order_lines.near(complete_df), "order_id"
        )

    return join_order_facts


def _make_sum_aggregator(
    keys: Sequence[str], count_column: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(F.sum(count_column).alias(count_column))
