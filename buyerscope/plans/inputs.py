"""Helpers for reading facts from a job's input directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from buyerscope.operators.facts import Facts, StoredFacts, clean_facts, uncleaned_facts
from buyerscope.sources import files
from buyerscope.sources.schemas import FACT_COLUMNS, FACT_TABLES, ORDER_TABLES
from buyerscope.sources.tables import (
    InputError,
    Marketplace,
    read_validated_parquet,
    table_file,
)

STORED_FACTS = table_file("stored_clean_facts")


def read_clean_facts(spark: SparkSession, input_dir: str) -> Facts:
    """Read the fact rows that have a match in all eight tables and contain no nulls.

    ``input_dir`` contains either the source tables or the output of ``clean_order_facts``.
    """
    facts_path = f"{input_dir}/{STORED_FACTS}"
    if not files.exists(spark, facts_path):
        return clean_facts(Marketplace(spark, input_dir).require(*FACT_TABLES))
    if not files.is_finished(spark, facts_path):
        raise InputError(
            f"the clean facts at {facts_path} were not written to their end"
        )
    return StoredFacts(
        read_validated_parquet(spark, facts_path, STORED_FACTS, FACT_COLUMNS)
    )


def read_uncleaned_facts(
    spark: SparkSession, input_dir: str, *, catalogue: bool = False
) -> Facts:
    """Read all fact rows of known customers, optionally with product and seller columns."""
    tables = Marketplace(spark, input_dir).require(
        *(FACT_TABLES if catalogue else ORDER_TABLES)
    )
    return uncleaned_facts(tables, catalogue=catalogue)
