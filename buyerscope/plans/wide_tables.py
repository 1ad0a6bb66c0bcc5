"""Jobs that denormalise the source tables into one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import wide
from buyerscope.plans.inputs import STORED_FACTS
from buyerscope.sources.csv_files import read_csv
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import FACT_TABLES, SOURCE_TABLES
from buyerscope.sources.tables import Marketplace


def order_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the eight order tables into one row per order, item, payment and review.

    Unmatched payments, reviews, products, sellers and customers are retained, with nulls in the
    other tables' columns.
    """
    return wide.all_fact_rows(Marketplace(spark, input_dir))


def clean_order_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact rows that match across all eight tables and have no missing values.

    Jobs that only need clean facts can use this job's output directory as their input directory.
    They then read a few columns from one table instead of joining eight.
    """
    facts = wide.complete_fact_rows(Marketplace(spark, input_dir).require(*FACT_TABLES))
    return JobOutput(spark, output_dir, "clean_order_facts").write_table(
        STORED_FACTS, facts
    )


def order_facts_geo(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the deduplicated wide table with seller and customer geolocation as CSV.

    Includes only orders with a known customer and a payment. A zip prefix listed in several states
    produces one row per state, using its first city in code point order. Returns the rows read
    back from the export. With ``compression="none"``, the files are plain text and several times
    larger.
    """
    geo_facts = wide.located_fact_rows(
        Marketplace(spark, input_dir).require(*SOURCE_TABLES)
    )
    output = JobOutput(spark, output_dir, "order_facts_geo")
    output.write_csv("facts", geo_facts, compression)
    return read_csv(
        spark, output.path("facts"), wide.GEO_FACT_COLUMNS, empty_is_null=False
    )
