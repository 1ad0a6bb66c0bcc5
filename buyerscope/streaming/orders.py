"""Stateful streaming jobs that keep one row per order in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.frames import union_all
from buyerscope.operators.order_updates import latest_export
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import DELIVERED, PURCHASED
from buyerscope.streaming.arrivals import FileStreamSource

_DEDUP_SALT_BUCKETS = 256


def get_latest_order_states(updates_df: DataFrame) -> DataFrame:
    """Return the latest update and the number of distinct updates for each order.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task. Deduplicating on a
    salted key first avoids skew by spreading a heavily duplicated update across many tasks.
    """
    state_columns = ("update_id", "exported_at", "order_status", DELIVERED)
    return (
        updates_df.select("order_id", *state_columns)
        .withColumn("salt", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
        .dropDuplicates(["update_id", "salt"])
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            latest_export(*state_columns[2:]).alias("current"),
            F.count("*").alias("update_count"),
        )
        .select(
            "order_id",
            *(f"current.{column}" for column in state_columns),
            "update_count",
        )
    )


def aggregate_order_payments(orders_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Sum payments per known order, regardless of whether the order or a payment arrives first.

    Aggregating the union of both streams keeps one state row per order. A stream-stream join would
    retain every payment indefinitely and send all payments for an order to one task.
    """
    placed_df = orders_df.selectExpr(
        "order_id", f"struct(customer_id, {PURCHASED}) AS placed"
    )
    return (
        union_all([placed_df, payments_df.select("order_id", "payment_value")])
        .groupBy("order_id")
        .agg(
            F.max("placed").alias("placed"),
            F.count_if(F.isnull("placed")).alias("payment_rows"),
            F.sum("payment_value").alias("paid_total"),
        )
        .filter("placed IS NOT NULL AND payment_rows > 0")
        .select("order_id", "placed.*", "payment_rows", "paid_total")
    )


def stream_order_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Track each order's current status, handling late and duplicate updates.

    The result has one row per order, with its latest export and distinct update count.
    """
    states_df = get_latest_order_states(
        arrivals.read(spark, input_dir, "order_updates")
    )
    return _upsert_current_orders(
        states_df, arrivals, JobOutput(spark, output_dir, "stream_order_state")
    )


def stream_paid_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Match incoming orders with incoming payments and maintain each order's paid total.

    The result has one row per order, written once both the order and a payment have arrived.
    """
    paid_orders_df = aggregate_order_payments(
        arrivals.read(spark, input_dir, "shop_orders"),
        arrivals.read(spark, input_dir, "order_payments"),
    )
    return _upsert_current_orders(
        paid_orders_df, arrivals, JobOutput(spark, output_dir, "stream_paid_orders")
    )


def _upsert_current_orders(
    orders_df: DataFrame, arrivals: FileStreamSource, output: JobOutput
) -> DataFrame:
    table = KeyedTable(
        output.spark, output.path("orders"), dict(orders_df.dtypes), ["order_id"]
    )
    arrivals.run(orders_df, table.upsert, output)
    return table.read()
