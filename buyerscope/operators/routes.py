"""Delivery time, late share, distance and review score per seller state and customer state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.dates import delivery_days
from buyerscope.operators.geography import COORDINATES
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import DELIVERED, ITEMS, REVIEWS
from buyerscope.sources.tables import Tables

EARTH_RADIUS_KM = 6371


def compute_route_metrics(tables: Tables) -> DataFrame:
    """Aggregate shipments (one per delivered order and seller) by seller and customer state."""
    centroids = materialize_as_parquet(
        _aggregate_zip_coordinates(tables["geolocation"])
    )

    def join_coordinates(table_name: str, role: str) -> DataFrame:
        join_key = f"{role}_zip_code_prefix"
        df = tables[table_name].filter(f"{role}_state IS NOT NULL")
        return df.join(centroids.toDF(join_key, f"{role}_point"), join_key, "left")

    orders = tables["shop_orders"].select(
        "order_id",
        "customer_id",
        delivery_days().alias("days"),
        (F.to_date(DELIVERED) > F.to_date("order_estimated_delivery_date")).alias(
            "is_late"
        ),
    )
    scores = (
        tables[REVIEWS].groupBy("order_id").agg(F.avg("review_score").alias("score"))
    )
    deliveries = (
        orders.filter("days IS NOT NULL")
        .join(scores, "order_id", "left")
        .join(join_coordinates("shop_customers", "customer"), "customer_id")
    )
    shipments = (
        tables[ITEMS]
        .select("order_id", "seller_id")
        .distinct()
        .join(join_coordinates("sellers", "seller"), "seller_id")
        .join(deliveries, "order_id")
    )
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("shipments"),
        # Whole days have low cardinality, which bounds the memory used by exact percentiles.
        F.percentile("days", 0.5).alias("median_days"),
        F.percentile("days", 0.9).alias("p90_days"),
        F.avg(F.col("is_late").cast("int")).alias("late_share"),
        F.avg("score").alias("mean_score"),
        F.avg(great_circle_km(F.col("seller_point"), F.col("customer_point"))).alias(
            "mean_km"
        ),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two points with ``lat`` and ``lng`` in radians."""
    lat_term, lng_term = (
        F.sin((end[axis] - start[axis]) / 2) ** 2 for axis in ("lat", "lng")
    )
    haversine = lat_term + F.cos(start["lat"]) * F.cos(end["lat"]) * lng_term
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def _aggregate_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    is_finite = " AND ".join(f"abs({axis}) < double('inf')" for axis in COORDINATES)
    lat, lng = (F.radians(F.avg(axis)) for axis in COORDINATES)
    centroid = F.struct(lat.alias("lat"), lng.alias("lng")).alias("point")
    return (
        geolocation.filter(is_finite)
        .groupBy("geolocation_zip_code_prefix")
        .agg(centroid)
    )
