"""Geospatial jobs: customer locations by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import geography, rfm
from buyerscope.operators.facts import UNCLEANED_ROWS, marked_facts, uncleaned_facts
from buyerscope.operators.routes import compute_route_metrics
from buyerscope.operators.segments import segment_metrics
from buyerscope.runtime import materialize
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import SOURCE_TABLES
from buyerscope.sources.tables import Marketplace, Tables

_LABELS = ("churn_risk", "segment")
POINT_COLUMNS = (*_LABELS, *geography.COORDINATES)


def geo_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid of the geolocation records for each city and zip prefix.

    Records with a null city or zip are excluded. Nulls are ignored separately for each coordinate.
    """
    return geography.centroids(Marketplace(spark, input_dir)["geolocation"])


def customer_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each known customer's location as the mean of their delivery zip prefix centroids.

    Each uncleaned fact row is counted once per city listed for its zip. Coordinates are null if
    none of the customer's zips has a geolocation record.
    """
    tables = Marketplace(spark, input_dir)
    return geography.person_locations(
        uncleaned_facts(tables).per_order(), tables["geolocation"]
    )


def segment_geo_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one anonymous map point per customer as JSON, with churn risk and segment.

    Labels match ``customer_segments`` and coordinates match ``customer_locations``.
    """
    tables = Marketplace(spark, input_dir).require(*SOURCE_TABLES)
    points = materialize(_build_map_points(tables))
    JobOutput(spark, output_dir, "segment_geo_points").write_json("points", points)
    return points


def segment_heatmap(
    spark: SparkSession, input_dir: str, cell_degrees: float = 1.0
) -> DataFrame:
    """Count customers by grid cell, churn risk and segment, so maps scale to any customer count.

    Cells are indexed by their floored coordinates. Customers without a location are excluded.
    """
    points = _build_map_points(Marketplace(spark, input_dir))
    return geography.grid_counts(points, *_LABELS, cell_degrees=cell_degrees)


def delivery_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute delivery performance for each route from seller state to customer state.

    A shipment is one seller's part of a delivered order, even if other order data is missing.
    Returns one row per route, with exact quantiles of delivery time in whole days, the share
    delivered after the promised date, the mean review score and the mean distance between the
    seller and customer zip prefixes.
    """
    return compute_route_metrics(Marketplace(spark, input_dir))


def _build_map_points(tables: Tables) -> DataFrame:
    """Compute customer segments from clean facts and locations from all facts, in a single pass."""
    orders = marked_facts(tables).per_order(*rfm.VALUE_INPUT)
    geocoded_df = geography.with_zip_centroids(orders, tables["geolocation"])
    metrics = rfm.compute_value_metrics(
        geocoded_df, further=geography.mean_location(UNCLEANED_ROWS)
    )
    return segment_metrics(metrics).select(*POINT_COLUMNS)
