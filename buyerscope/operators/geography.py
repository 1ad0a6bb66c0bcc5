"""Coordinates for zip prefixes, and for persons based on their orders' zip prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns
from buyerscope.functions.aggregates import FACT_ROWS
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import PERSON

COORDINATES = ("geolocation_lat", "geolocation_lng")


def centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean coordinates per city and zip prefix."""
    return (
        geolocation.filter("geolocation_city IS NOT NULL")
        .filter("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy("geolocation_city", "geolocation_zip_code_prefix")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(coord).alias(coord) for coord in COORDINATES),
        )
    )


def with_zip_centroids(orders: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add the centroid coordinate sums and counts for each order's zip prefix.

    Materializing the lookup first lets Spark broadcast it if small, or split skewed partitions.
    """
    zip_prefix = F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix")
    agg_exprs = {
        f"{coord}_{fn}": f"{fn}({coord})"
        for coord in COORDINATES
        for fn in ("sum", "count")
    }
    zip_lookup = materialize_as_parquet(
        centroids(geolocation).groupBy(zip_prefix).agg(*to_aliased_columns(agg_exprs))
    )
    return orders.join(zip_lookup, "customer_zip_code_prefix", "left")


def mean_location(weight: str) -> list[Column]:
    """Build aggregates for the mean coordinates over all (fact row, zip centroid) pairs.

    They apply to the output of ``with_zip_centroids``, so the pairs are never expanded.
    ``weight`` names the column holding each order's fact row count.
    """
    return to_aliased_columns(
        {
            coord: f"try_divide(sum({weight} * {coord}_sum), sum({weight} * {coord}_count))"
            for coord in COORDINATES
        }
    )


def person_locations(
    orders: DataFrame, geolocation: DataFrame, weight: str = FACT_ROWS
) -> DataFrame:
    """Compute each person's location as the weighted mean of their order destinations."""
    return (
        with_zip_centroids(orders, geolocation)
        .groupBy(PERSON)
        .agg(*mean_location(weight))
    )


def grid_counts(
    points: DataFrame, *label_cols: str, cell_degrees: float = 1
) -> DataFrame:
    """Count points with coordinates per label and grid cell; cell 0 starts at 0 degrees."""
    cell_lat, cell_lng = (F.floor(F.col(coord) / cell_degrees) for coord in COORDINATES)
    return (
        points.dropna(subset=COORDINATES)
        .groupBy(cell_lat.alias("cell_lat"), cell_lng.alias("cell_lng"), *label_cols)
        .agg(F.count("*").alias("persons"))
    )
