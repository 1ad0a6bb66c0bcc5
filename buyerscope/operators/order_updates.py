"""Resolve each order's latest state from late, duplicate or out-of-order exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.bins import count_edges_below
from buyerscope.sources.schemas import COLUMNS, TIME

STORED_ORDER_COLUMNS = {
    **COLUMNS["shop_orders"],
    "update_id": "bigint",
    "exported_at": TIME,
    "change_kind": "string",
}


def latest_export(*columns: str) -> Column:
    """Aggregate to the latest export as a struct, breaking ties by the highest update id."""
    return F.max(F.struct("exported_at", "update_id", *columns))


def split_into_batches(updates_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates by id range into consecutive batches of roughly equal size."""
    boundaries = updates_df.approxQuantile(
        "update_id", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_id = count_edges_below(F.col("update_id"), boundaries)
    return [updates_df.filter(batch_id == i) for i in range(num_batches)]


def as_stored_orders(orders_df: DataFrame) -> DataFrame:
    """Mark orders as not yet updated, with a null export time so that any update supersedes them."""
    return orders_df.selectExpr(
        "*", "NULL AS update_id", "NULL AS exported_at", "'kept' AS change_kind"
    )


def as_stored_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate updates by order, marking each as an insert until merged with a stored row."""
    return settle(updates_df.withColumn("change_kind", F.lit("inserted")))


def settle(candidates: DataFrame) -> DataFrame:
    """Keep the latest record per order, with its ``change_kind`` relative to the initial snapshot."""
    state_columns = [
        column for column in COLUMNS["shop_orders"] if column != "order_id"
    ]
    change_kind = (
        "IF(is_new, 'inserted', IF(winner.update_id IS NULL, 'kept', 'updated'))"
    )
    return (
        candidates.groupBy("order_id")
        .agg(
            latest_export(*state_columns).alias("winner"),
            F.expr("bool_and(change_kind = 'inserted') AS is_new"),
        )
        .selectExpr("order_id", "winner.*", f"{change_kind} AS change_kind")
    )
