"""Recommend products bought by peers with the same cohort and favourite category.

Products are ranked once per peer group. Excluding a person's order history removes at most one
candidate per product ordered, so only that many candidates are needed beyond the list length. The
cost is linear in purchases: persons are never joined to each other or to all of their group's
products. Most persons need only the top of the ranking, which is joined as a single array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns
from buyerscope.functions.aggregates import FACT_ROWS, fact_rows, most_frequent
from buyerscope.functions.dates import order_month
from buyerscope.operators.facts import marked_facts
from buyerscope.operators.ranking import RangePartitionedTable
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import CATEGORY, PERSON
from buyerscope.sources.tables import Tables

_PEER_GROUP_KEYS = ["cohort_month", "favorite_category"]
_RECOMMENDATION_COLUMNS = ["product_id", "peer_buyers", "all_buyers"]
_RANKS_PER_ROW = 1_000

# Order histories with up to this many products are collected into an array. Longer ones are joined.
_FEW_PRODUCTS = 32


def recommend_products(tables: Tables, length: int) -> DataFrame:
    """Return the top ``length`` products for each person, excluding those already ordered."""
    # Products that appear only in a person's incomplete orders have zero fact rows and a null month.
    history_df = materialize_as_parquet(
        marked_facts(tables)
        .per_order(by=["product_id", CATEGORY])
        .filter("product_id IS NOT NULL")
        .groupBy(PERSON, "product_id", CATEGORY)
        .agg(
            fact_rows(),
            F.min(F.when(F.col(FACT_ROWS) > 0, order_month())).alias("cohort_month"),
        )
    )
    persons = materialize_as_parquet(_assign_peer_groups(history_df))
    ranking_df = _rank_products(history_df.filter(F.col(FACT_ROWS) > 0), persons)
    rank_bounds = to_aliased_columns({"best": "min(place)", "worst": "max(place)"})
    extents = materialize_as_parquet(
        ranking_df.groupBy(*_PEER_GROUP_KEYS).agg(*rank_bounds)
    )
    has_short_history = F.col("products") <= _FEW_PRODUCTS
    short_history_recs_df = _recommend_from_top_products(
        persons.filter(has_short_history), history_df, ranking_df, extents, length
    )
    long_history_recs_df = _recommend_by_rank(
        persons.filter(~has_short_history), history_df, ranking_df, extents, length
    )
    return short_history_recs_df.unionByName(long_history_recs_df)


def _assign_peer_groups(history_df: DataFrame) -> DataFrame:
    """Return the peer group and number of ``products`` ordered for each person with clean facts."""
    agg_exprs = fact_rows(), F.min("cohort_month").alias("cohort_month")
    favourite = most_frequent(CATEGORY, FACT_ROWS).alias("favorite_category")
    return (
        history_df.groupBy(PERSON, CATEGORY)
        .agg(*agg_exprs, F.count("*").alias("products"))
        .groupBy(PERSON)
        .agg(*agg_exprs, F.sum("products").alias("products"), favourite)
        .filter(F.col(FACT_ROWS) > 0)
        .drop(FACT_ROWS)
    )


def _rank_products(bought: DataFrame, persons: DataFrame) -> DataFrame:
    """Materialize products with a global row number ``place``, sorted by group, most popular first.

    A product is only recommended to non-buyers, so its peer count never includes the recipient.
    """
    buyer_counts_df = bought.groupBy("product_id").agg(F.count("*").alias("all_buyers"))
    products_df = (
        bought.select(PERSON, "product_id")
        .join(persons, PERSON)
        .groupBy(*_PEER_GROUP_KEYS, "product_id")
        .agg(F.count("*").alias("peer_buyers"), F.lit(1).alias("place"))
        .join(buyer_counts_df, "product_id")
    )
    order_by = [
        *_PEER_GROUP_KEYS,
        F.desc("peer_buyers"),
        F.desc("all_buyers"),
        "product_id",
    ]
    partitioned = RangePartitionedTable(products_df, order_by, ["place"])
    return materialize_as_parquet(
        partitioned.with_running_totals(partitioned.rows, {"place": "place"})
    )


def _recommend_from_top_products(
    persons: DataFrame,
    history_df: DataFrame,
    ranking_df: DataFrame,
    extents: DataFrame,
    length: int,
) -> DataFrame:
    """Recommend for short histories by filtering ordered products out of the group's top products."""
    last_rank = F.least("worst", F.col("best") + _FEW_PRODUCTS + length - 1)
    top_products_df = (
        ranking_df.join(
            extents.select(F.explode(F.sequence("best", last_rank)).alias("place")),
            "place",
        )
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", *_RECOMMENDATION_COLUMNS))
            ).alias("head")
        )
    )
    candidates = F.slice("head", 1, F.size("own") + length)
    new_products = F.filter(
        candidates, lambda product: ~F.array_contains("own", product["product_id"])
    )
    return (
        persons.join(history_df.select(PERSON, "product_id"), PERSON)
        .groupBy(PERSON, *_PEER_GROUP_KEYS)
        .agg(F.collect_list("product_id").alias("own"))
        .join(materialize_as_parquet(top_products_df), _PEER_GROUP_KEYS)
        .select(
            PERSON,
            F.posexplode(F.slice(new_products, 1, length)).alias("position", "offer"),
        )
        .selectExpr(
            PERSON,
            "position + 1 AS list_rank",
            *(f"offer.{name}" for name in _RECOMMENDATION_COLUMNS),
        )
    )


def _recommend_by_rank(
    persons: DataFrame,
    history_df: DataFrame,
    ranking_df: DataFrame,
    extents: DataFrame,
    length: int,
) -> DataFrame:
    """Recommend for histories of any length, using one row per person and candidate rank."""
    already_ordered_df = history_df.join(persons, PERSON, "left_semi")
    rank_window = Window.partitionBy(PERSON).orderBy("place")
    return (
        _wanted_places(persons, extents, length)
        .join(ranking_df.drop(*_PEER_GROUP_KEYS), "place")
        .join(already_ordered_df, [PERSON, "product_id"], "left_anti")
        .withColumn("list_rank", F.row_number().over(rank_window))
        .filter(F.col("list_rank") <= length)
        .select(PERSON, "list_rank", *_RECOMMENDATION_COLUMNS)
    )


def _wanted_places(persons: DataFrame, extents: DataFrame, length: int) -> DataFrame:
    """Generate each person's candidate ranks, chunked across tasks to avoid skew from heavy buyers."""
    last_rank = F.least("worst", F.col("best") + F.col("products") + length - 1)
    rank_chunk = F.sequence(
        "start", F.least("last", F.col("start") + _RANKS_PER_ROW - 1)
    )
    return (
        persons.join(extents, _PEER_GROUP_KEYS)
        .withColumn("last", last_rank)
        .selectExpr(
            PERSON, "last", f"explode(sequence(best, last, {_RANKS_PER_ROW})) AS start"
        )
        .repartition(PERSON, "start")
        .select(PERSON, F.explode(rank_chunk).alias("place"))
    )
