"""Ingestion jobs: load the shop's exports into typed tables and keep them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.operators import item_exports, order_updates
from buyerscope.operators.quality import profile_columns
from buyerscope.runtime import materialize, run_concurrently_by_key, run_concurrently
from buyerscope.sources import files
from buyerscope.sources.csv_files import read_csv
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import COLUMNS, SOURCE_TABLES
from buyerscope.sources.tables import InputError, Marketplace, table_file

# Alternative file names that the shop's database uses when exporting some tables.
EXPORT_NAMES = {
    "shop_orders": "orders",
    "order_items": "orders_items",
    "shop_customers": "customers",
    "category_translations": "product_category_name_translation",
}


def load_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nine CSV exports into typed tables and profile their columns.

    Returns one row per loaded column, with its row, non-null, distinct and character counts. Each
    export is a ``.csv`` file or directory named after its table or its ``EXPORT_NAMES`` entry. All
    headers are validated before anything is written. The output directory can be used as the input
    directory for other jobs.
    """
    exports = run_concurrently_by_key(
        spark, SOURCE_TABLES, lambda name: _read_export(spark, input_dir, name)
    )
    output = JobOutput(spark, output_dir, "load_csv_exports")
    loaded_tables = run_concurrently_by_key(
        spark,
        SOURCE_TABLES,
        lambda name: output.write_table(table_file(name), exports[name]),
    )
    return profile_columns(loaded_tables)


def ingest_item_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw item export lines into typed rows and quarantine invalid lines.

    Returns one row per non-empty data line. ``status`` is ``ok`` or the first failed check:
    ``bad_header``, ``bad_shape`` or ``bad_value``. Both output tables are fully overwritten, so
    reruns are idempotent.
    """
    lines = Marketplace(spark, input_dir).require("item_export_lines")[
        "item_export_lines"
    ]
    parsed_df = materialize(item_exports.parse_item_lines(lines))
    is_valid = F.col("status") == item_exports.OK
    valid_df = parsed_df.filter(is_valid).drop("line_text", "status")
    invalid_df = parsed_df.filter(~is_valid).drop(*item_exports.ITEM_COLUMNS)
    output = JobOutput(spark, output_dir, "ingest_item_exports")
    run_concurrently(
        spark,
        lambda: output.write_table("items", valid_df),
        lambda: output.write_table("quarantine", invalid_df),
    )
    return parsed_df.drop("line_text")


def merge_order_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert order updates into the orders table, handling out-of-order arrivals.

    Returns the stored orders, each marked as ``kept``, ``updated`` or ``inserted``. An empty table
    is initialized from ``shop_orders``. Updates are committed in ``batches`` batches, in arrival
    order. The latest export of each order takes precedence, so replaying a batch is idempotent.
    """
    tables = Marketplace(spark, input_dir).require("shop_orders", "order_updates")
    path = JobOutput(spark, output_dir, "merge_order_updates").path("orders")
    target_table = KeyedTable(
        spark, path, order_updates.STORED_ORDER_COLUMNS, ["order_id"]
    )
    if target_table.next_version() == 0:
        target_table.upsert(order_updates.as_stored_orders(tables["shop_orders"]))
    for batch in order_updates.split_into_batches(tables["order_updates"], batches):
        target_table.merge(order_updates.as_stored_updates(batch), order_updates.settle)
    return target_table.read()


def _read_export(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    for export_name in (table_name, EXPORT_NAMES.get(table_name, table_name)):
        if files.exists(spark, path := f"{input_dir}/{export_name}.csv"):
            return read_csv(spark, path, COLUMNS[table_name])
    raise InputError(f"the export of {table_name} is missing from {input_dir}")
