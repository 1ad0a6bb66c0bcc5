"""Data quality checks: nulls, duplicate rows and referential integrity."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import (
    to_column_map,
    to_aliased_columns,
    create_local_df,
    union_all,
)
from buyerscope.functions.aggregates import FACT_ROWS, sum_or_zero
from buyerscope.operators.facts import marked_facts
from buyerscope.operators.measures import LINE_TABLE_BY_COLUMN, FactCount, filled
from buyerscope.sources.schemas import (
    COLUMNS,
    FACT_COLUMNS,
    FACT_TABLES,
    LINE_TABLES,
    REVIEW_COMMENTS,
)
from buyerscope.sources.tables import Tables

NULL_PROFILE_INPUT = tuple(map(filled, LINE_TABLE_BY_COLUMN))

_JOIN_KEYS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "product_category_name",
)
_ZIP = "geolocation_zip_code_prefix"


class ForeignKey(NamedTuple):
    """A column whose values should all occur in a column of another table."""

    table: str
    column: str
    target: str
    target_column: str


FOREIGN_KEYS = (
    *(
        ForeignKey(table, "order_id", "shop_orders", "order_id")
        for table in LINE_TABLES
    ),
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translations",
        "product_category_name",
    ),
    ForeignKey("shop_customers", "customer_zip_code_prefix", "geolocation", _ZIP),
    ForeignKey("sellers", "seller_zip_code_prefix", "geolocation", _ZIP),
)


def count_fact_nulls(groups_df: DataFrame) -> DataFrame:
    """Count nulls in every fact column, given facts aggregated with ``NULL_PROFILE_INPUT``."""
    non_null_exprs = (
        (
            f"sum({name}_count)"
            if name in LINE_TABLE_BY_COLUMN
            else f"sum(IF({name} IS NULL, 0, {FACT_ROWS}))"
        )
        for name in FACT_COLUMNS
    )
    counts_df = groups_df.selectExpr(
        f"coalesce(sum({FACT_ROWS}), 0) AS row_count",
        f"array({', '.join(non_null_exprs)}) AS present",
    )
    stack_args = ", ".join(
        f"'{name}', '{dtype}', row_count - coalesce(present[{index}], 0)"
        for index, (name, dtype) in enumerate(FACT_COLUMNS.items())
    )
    return counts_df.selectExpr(
        f"stack({len(FACT_COLUMNS)}, {stack_args}) AS (column_name, data_type, null_rows)",
        "row_count",
    ).selectExpr(
        "column_name",
        "data_type",
        "row_count",
        "null_rows",
        "try_divide(null_rows, row_count) AS null_share",
    )


def to_presence_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace non-null values in ``columns`` with true, which is sufficient for counting nulls."""
    return df.withColumns(
        to_column_map({c: f"IF({c} IS NULL, NULL, true)" for c in columns})
    )


def tables_to_presence_flags(tables: Tables, keep: Sequence[str] = ()) -> Tables:
    """Apply ``to_presence_flags`` to all columns but the join keys and ``keep``, before any shuffle."""
    preserved_columns = {*_JOIN_KEYS, *keep}
    return {
        table: to_presence_flags(tables[table], set(COLUMNS[table]) - preserved_columns)
        for table in FACT_TABLES
    }


def count_fact_duplicates(tables: Tables) -> DataFrame:
    """Count total, distinct and duplicate fact rows, before and after cleaning.

    Two facts are duplicates if and only if their item, payment and review match, so an order's
    distinct fact count is the product of its distinct row counts in each line table.
    """
    measures = (
        FactCount("every", "sum(copies)"),
        FactCount("different"),
        FactCount("every_clean", "sum(copies)", clean_only=True),
        FactCount("different_clean", clean_only=True),
    )
    deduplicated_lines = {
        table: deduplicate_with_counts(tables[table].drop(*REVIEW_COMMENTS))
        for table in LINE_TABLES
    }
    return (
        marked_facts(ChainMap(deduplicated_lines, tables), measures)
        .per_order()
        .agg(*(sum_or_zero(measure.name).alias(measure.name) for measure in measures))
        .selectExpr(
            "stack(2, 'uncleaned', every, different, 'clean', every_clean, different_clean) "
            "AS (stage, row_count, distinct_rows)"
        )
        .withColumn("duplicate_rows", F.expr("row_count - distinct_rows"))
    )


def compute_foreign_key_coverage(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count null, matched and unmatched rows, and unreferenced target keys, for each foreign key.

    Both sides of all foreign keys share one aggregation, so a hot key shuffles one row per task.
    """

    def select_keys(
        fk_index: int, table: str, column: str, ref_count: int
    ) -> DataFrame:
        return tables[table].selectExpr(
            f"{fk_index} AS link", f"string({column}) AS key", f"{ref_count} AS uses"
        )

    key_dfs = [
        select_keys(i, fk.table, fk.column, ref_count=1)
        for i, fk in enumerate(foreign_keys)
    ]
    key_dfs += [
        select_keys(i, fk.target, fk.target_column, ref_count=0)
        for i, fk in enumerate(foreign_keys)
    ]
    # Emit a row for every foreign key, even if both of its tables are empty.
    placeholder_df = key_dfs[0].sparkSession.range(len(foreign_keys), numPartitions=1)
    key_dfs.append(placeholder_df.selectExpr("int(id) AS link", "0 AS uses"))
    key_usage_df = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(F.sum("uses").alias("uses"), F.expr("min(uses) = 0 AS known"))
    )
    metrics = {
        "null_rows": "sum(IF(key IS NULL, uses, 0))",
        "matched_rows": "sum(IF(key IS NOT NULL AND known, uses, 0))",
        "unmatched_rows": "sum(IF(key IS NOT NULL AND NOT known, uses, 0))",
        "unused_keys": "count_if(key IS NOT NULL AND uses = 0)",
    }
    return (
        key_usage_df.groupBy("link")
        .agg(*to_aliased_columns(metrics))
        .select(
            F.get(F.lit([fk.table for fk in foreign_keys]), "link").alias("table_name"),
            F.get(F.lit([fk.column for fk in foreign_keys]), "link").alias(
                "column_name"
            ),
            *metrics,
        )
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_nulls(deduplicated_df: DataFrame) -> tuple[int, int, dict[str, int]]:
    """Count original rows, distinct rows and nulls per column in ``deduplicate_with_counts`` output."""
    columns = deduplicated_df.drop("copies").columns
    [(total_rows, distinct_rows, *non_null_counts)] = deduplicated_df.selectExpr(
        "coalesce(sum(copies), 0)",
        "count(*)",
        *(f"count({column})" for column in columns),
    ).collect()
    return (
        total_rows,
        distinct_rows,
        {
            column: distinct_rows - count
            for column, count in zip(columns, non_null_counts)
        },
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-null values, distinct values and characters for every column in ``tables``."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_args = []
        for column, dtype in df.dtypes:
            # Adding zero normalizes -0.0 to 0.0 before the cast to string.
            value_expr = f"{column} + 0" if dtype == "double" else column
            stack_args.append(f"{len(column_metadata)}, string({value_expr})")
            column_metadata.append((len(column_metadata), table, column, dtype))
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        unpivoted_dfs.append(df.selectExpr(stack_expr))
    metrics = {
        "row_count": "sum(copies)",
        "non_null": "sum(IF(value IS NULL, 0, copies))",
        "distinct_values": "count(value)",
        "text_chars": "sum(copies * length(value))",
    }
    stats_df = (
        deduplicate_with_counts(union_all(unpivoted_dfs))
        .groupBy("column_no")
        .agg(*to_aliased_columns(metrics))
    )
    schema = "column_no int, table_name string, column_name string, kind string"
    return (
        create_local_df(stats_df.sparkSession, column_metadata, schema)
        .join(stats_df, "column_no", "left")
        .fillna(0)
        .withColumn("text_chars", F.expr("IF(kind = 'string', text_chars, NULL)"))
        .select("table_name", "column_name", *metrics)
    )
