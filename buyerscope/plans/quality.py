"""Data quality jobs for the source tables and the joined wide table."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from buyerscope.frames import create_local_df
from buyerscope.operators import order_checks, quality
from buyerscope.operators.facts import uncleaned_facts
from buyerscope.runtime import (
    materialize,
    run_concurrently_by_key,
    run_concurrently,
    materialize_as_parquet,
)
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import FACT_TABLES, SOURCE_TABLES
from buyerscope.sources.tables import Marketplace, table_file


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the data type and null count of each wide-table column before cleaning.

    Returns one row per column. Nulls come from either the source data or unmatched joins, so the
    profile shows which columns cause rows to be dropped from the clean facts.
    """
    facts = uncleaned_facts(
        quality.tables_to_presence_flags(Marketplace(spark, input_dir)), catalogue=True
    )
    return quality.count_fact_nulls(facts.per_order(*quality.NULL_PROFILE_INPUT))


def duplicate_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count exact duplicate rows in the wide table, before and after cleaning.

    Returns one row per stage. Duplicates in the exports fan out in joins and inflate every count
    and sum, so run ``clean_source_tables`` if the duplicate count is high.
    """
    return quality.count_fact_duplicates(Marketplace(spark, input_dir))


def unmatched_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows each join would drop and the keys that are never referenced.

    Returns one row per foreign key relationship, with its null, matched and unmatched row counts.
    """
    return quality.compute_foreign_key_coverage(Marketplace(spark, input_dir))


def clean_source_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_missing_percent: int = 60,
) -> DataFrame:
    """Deduplicate the source tables, drop mostly null columns and write the results.

    Returns one row per column, with its table's input and output row counts, its null count and
    whether it was kept. The output directory can be used as the input directory for other jobs.
    """
    tables = Marketplace(spark, input_dir).require(*SOURCE_TABLES)
    output = JobOutput(spark, output_dir, "clean_source_tables")

    def clean_table(table_name: str) -> list[tuple]:
        deduped_df = materialize(quality.deduplicate_with_counts(tables[table_name]))
        rows_in, rows_out, null_counts = quality.count_nulls(deduped_df)
        keep_cols = [
            name
            for name in null_counts
            if 100 * null_counts[name] <= max_missing_percent * rows_out
        ]
        if keep_cols:
            output.write_table(table_file(table_name), deduped_df.select(*keep_cols))
        return [
            (table_name, name, rows_in, rows_out, null_counts[name], name in keep_cols)
            for name in null_counts
        ]

    return create_local_df(
        spark,
        chain(*run_concurrently_by_key(spark, SOURCE_TABLES, clean_table).values()),
        "table_name string, column_name string, rows_in bigint, rows_out bigint, "
        "null_rows bigint, kept boolean",
    )


def order_quality_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alert_factor: int = 2,
) -> DataFrame:
    """Validate orders, quarantine failures and flag months where a rule's failure rate spikes.

    An order fails if it has no customer, items or payments, if its timestamps are out of order, or
    if it produces no clean fact row. Returns one row per purchase month and rule; ``alert`` is set
    when the failure rate exceeds ``alert_factor`` times the pooled rate of all earlier months.
    Orders without a purchase timestamp are counted under ``unknown``. Writes failing orders and
    their failed rules to ``quarantine``, and the monthly metrics to ``monthly``.
    """
    tables = Marketplace(spark, input_dir).require(*FACT_TABLES)
    checked_df = materialize_as_parquet(order_checks.check_orders(tables))
    output = JobOutput(spark, output_dir, "order_quality_monitor")
    monthly_df, _ = run_concurrently(
        spark,
        lambda: output.write_table(
            "monthly", order_checks.monthly_failures(checked_df, alert_factor)
        ),
        lambda: output.write_table(
            "quarantine", checked_df.filter("size(failed_rules) > 0")
        ),
    )
    return monthly_df
