"""The three denormalised order tables, at fact row grain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import union_all
from buyerscope.operators.facts import (
    clean_facts,
    enrich_items,
    order_lines,
    translated_products,
)
from buyerscope.operators.hot_orders import (
    ROWS_PER_SLICE,
    FramesByName,
    JoinFunction,
    find_hot_orders,
    join_orders,
)
from buyerscope.sources.schemas import FACT_COLUMNS, ITEMS, PAYMENTS, REVIEWS
from buyerscope.sources.tables import Tables

_LOCATION_COLUMNS = {"zip_code_prefix": "bigint", "city": "string", "state": "string"}
GEO_FACT_COLUMNS = FACT_COLUMNS | {
    f"{role}_geolocation_{column}": dtype
    for role in ("seller", "customer")
    for column, dtype in _LOCATION_COLUMNS.items()
}

_ORDERS = "orders"


def complete_fact_rows(
    tables: Tables, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the fact rows that match across all eight tables and have no missing values."""
    facts = clean_facts(tables)
    frames = {_ORDERS: facts.orders.join(facts.customers, "customer_id"), **facts.lines}

    def join_frames(inputs: FramesByName, join: JoinFunction) -> DataFrame:
        return reduce(join, inputs.values())

    joined = join_orders(frames, find_hot_orders(tables, rows_per_slice), join_frames)
    return joined.selectExpr(*FACT_COLUMNS)


def all_fact_rows(tables: Tables, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Return all fact rows, plus unmatched rows from every table except items and translations.

    Spark can neither broadcast a full outer join nor split its skewed keys. Products, sellers and
    customers are therefore left-joined, and those that no order references are unioned afterwards.
    """
    orders = tables["shop_orders"]
    frames = {
        _ORDERS: orders.join(tables["shop_customers"], "customer_id", "left"),
        **order_lines(tables, enrich_items(tables, "left")),
    }

    def join_frames(inputs: FramesByName, join: JoinFunction) -> DataFrame:
        order_items = join(inputs[_ORDERS], inputs[ITEMS], "left")
        return join(
            order_items, join(inputs[PAYMENTS], inputs[REVIEWS], "full"), "full"
        )

    referenced_customer_ids = orders.select("customer_id").distinct()
    union_inputs = [
        join_orders(frames, find_hot_orders(tables, rows_per_slice), join_frames),
        tables["shop_customers"].join(
            referenced_customer_ids, "customer_id", "left_anti"
        ),
        _find_unreferenced_catalogue_rows(tables),
    ]
    return union_all(union_inputs).selectExpr(*FACT_COLUMNS)


def located_fact_rows(
    tables: Tables, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the distinct fact rows of paid orders, with seller and customer geolocation.

    Order lines are deduplicated as part of the join's shuffle, so no extra shuffle is needed.
    """
    locations = (
        tables["geolocation"]
        .groupBy("geolocation_zip_code_prefix", "geolocation_state")
        .agg(F.min("geolocation_city").alias("geolocation_city"))
    )
    catalogue = {
        ITEMS: tables[ITEMS],
        "products": tables["products"],
        "category_translations": tables["category_translations"],
        "sellers": _join_geolocation(tables["sellers"], locations, "seller"),
    }
    customers = _join_geolocation(tables["shop_customers"], locations, "customer")
    lines = order_lines(tables, enrich_items(catalogue, "left"))
    frames = {_ORDERS: tables["shop_orders"].join(customers, "customer_id"), **lines}

    def join_frames(inputs: FramesByName, join: JoinFunction) -> DataFrame:
        paid_orders = join(inputs[_ORDERS], inputs[PAYMENTS])
        return join(join(paid_orders, inputs[REVIEWS], "left"), inputs[ITEMS], "left")

    joined = join_orders(
        frames, find_hot_orders(tables, rows_per_slice), join_frames, distinct=lines
    )
    return joined.selectExpr(*GEO_FACT_COLUMNS)


def _find_unreferenced_catalogue_rows(tables: Tables) -> DataFrame:
    """Return the products and sellers not referenced by any item of a known order."""
    sold_items = tables[ITEMS].join(tables["shop_orders"], "order_id", "left_semi")
    dimensions = {
        "product_id": translated_products(tables, "left"),
        "seller_id": tables["sellers"],
    }
    referenced_ids = sold_items.unpivot(
        [], list(dimensions), "id_column", "id"
    ).distinct()
    catalogue = union_all(
        df.withColumns({"id_column": F.lit(column), "id": F.col(column)})
        for column, df in dimensions.items()
    )
    return catalogue.join(referenced_ids, ["id_column", "id"], "left_anti").drop(
        "id_column", "id"
    )


def _join_geolocation(df: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    prefixed_locations = locations.toDF(
        *(f"{role}_{column}" for column in locations.columns)
    )
    join_condition = F.expr(
        f"{role}_zip_code_prefix = {role}_geolocation_zip_code_prefix"
    )
    return df.join(prefixed_locations, join_condition, "left")
