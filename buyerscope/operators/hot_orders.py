"""Salted joins that distribute very large orders across tasks when building the wide table.

An order with thousands of items and payments has a small input but a huge join output. Spark's skew
handling uses input sizes, so it neither splits such an order nor avoids coalescing its partitions.
Hot orders are therefore joined in a separate branch with a fixed partition count. Each is salted
into slices: rows of its largest line table are assigned round-robin, and its other rows are
replicated to every slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns, union_all
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import ITEMS, LINE_TABLES
from buyerscope.sources.tables import Tables

ROWS_PER_SLICE = 250_000

# Slices are hash-partitioned. Allocating several tasks per full slice keeps collisions rare.
_ROWS_PER_TASK = ROWS_PER_SLICE // 4
_MIN_TASKS = 32
_SLICE_KEYS = ["order_id", "order_slice"]

FramesByName = Mapping[str, DataFrame]
JoinFunction = Callable[..., DataFrame]


def find_hot_orders(tables: Tables, rows_per_slice: int) -> DataFrame:
    """Find and materialize the orders whose join output exceeds ``rows_per_slice``.

    In the result, ``line`` names the table to salt and ``slices`` is the number of salt values.
    Lines are counted by order hash, which is a quarter of an id's size. On a hash collision both
    orders are salted, which does not affect the joined rows.
    """
    table_names = ("shop_orders", *LINE_TABLES)
    order_refs = union_all(
        tables[name].select(
            _order_hash().alias("order_hash"), F.lit(source).alias("source")
        )
        for source, name in enumerate(table_names)
    )
    counts = (
        order_refs.groupBy("order_hash").agg(
            *to_aliased_columns(
                {
                    name: f"count_if(source = {source})"
                    for source, name in enumerate(table_names)
                }
            )
        )
        # Orphaned items never appear in a wide table.
        .withColumn(ITEMS, F.col(ITEMS) * F.col("shop_orders"))
    )
    fanout = math.prod(F.greatest(F.col(table), F.lit(1.0)) for table in LINE_TABLES)
    line_counts = (
        F.struct(F.col(table).alias("rows"), F.lit(table).alias("name"))
        for table in LINE_TABLES
    )
    largest = F.greatest(*line_counts)
    num_slices = F.ceil(F.least(fanout / rows_per_slice, largest["rows"]))
    hot_orders = counts.filter(fanout > rows_per_slice).select(
        "order_hash", fanout, largest["name"], num_slices
    )
    return materialize_as_parquet(
        hot_orders.toDF("order_hash", "order_size", "line", "slices")
    )


def join_orders(
    frames: FramesByName,
    hot_orders: DataFrame,
    combine: Callable[[FramesByName, JoinFunction], DataFrame],
    distinct: Collection[str] = (),
) -> DataFrame:
    """Join the frames by order using ``combine``, salting the join key for hot orders.

    ``combine`` receives the frames and a function that joins two of them by order.
    The frames named in ``distinct`` are deduplicated first. Except for hot orders, deduplication
    reuses the shuffle required by the join.
    """

    def combine_unsalted(inputs: FramesByName) -> DataFrame:
        deduplicated = {
            name: inputs[name].repartition("order_id").distinct() for name in distinct
        }
        return combine({**inputs, **deduplicated}, join_by_order)

    def join_by_order(
        left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return left.join(right, "order_id", how)

    def join_by_slice(
        left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        num_partitions = max(math.ceil(hot_row_count / _ROWS_PER_TASK), _MIN_TASKS)
        left, right = (
            df.repartition(num_partitions, *_SLICE_KEYS) for df in (left, right)
        )
        return left.join(right.hint("merge"), _SLICE_KEYS, how)

    [(hot_row_count,)] = hot_orders.agg(F.sum("order_size")).collect()
    if not hot_row_count:
        return combine_unsalted(frames)
    regular_frames = {
        name: _filter_by_hot_orders(df, hot_orders, "left_anti")
        for name, df in frames.items()
    }
    hot_distinct = {
        name: _filter_by_hot_orders(frames[name], hot_orders, "left_semi").distinct()
        for name in distinct
    }
    hot_joined = combine(
        _assign_slices({**frames, **hot_distinct}, hot_orders), join_by_slice
    ).drop("order_slice")
    return combine_unsalted(regular_frames).unionByName(hot_joined)


def _assign_slices(frames: FramesByName, hot_orders: DataFrame) -> dict[str, DataFrame]:
    """Return the rows of the hot orders with an ``order_slice`` salt column."""
    salt = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), "slices")
    # Salting by position also spreads exact duplicates. Materialize to keep the salts stable.
    salted = {
        table: materialize_as_parquet(
            _filter_by_hot_orders(
                frames[table], hot_orders.filter(F.col("line") == table), "inner"
            )
            .withColumn("order_slice", salt)
            .drop(*hot_orders.columns)
        )
        for (table,) in hot_orders.select("line").distinct().collect()
    }
    # Replicating to an empty slice would produce an extra row in an outer join.
    used_slices = materialize_as_parquet(
        union_all(df.select(_SLICE_KEYS) for df in salted.values()).distinct()
    )
    sliced = {}
    for name, df in frames.items():
        target_slices = _filter_by_hot_orders(
            used_slices, hot_orders.filter(F.col("line") != name), "left_semi"
        )
        replicated = df.join(target_slices, "order_id")
        sliced[name] = (
            replicated.unionByName(salted[name]) if name in salted else replicated
        )
    return sliced


def _filter_by_hot_orders(df: DataFrame, hot_orders: DataFrame, how: str) -> DataFrame:
    return df.join(hot_orders, _order_hash() == F.col("order_hash"), how)


def _order_hash() -> Column:
    return F.xxhash64("order_id")
