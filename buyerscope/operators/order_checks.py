"""Data quality rules for orders, and their monthly failure rates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns, union_all
from buyerscope.functions.bins import INTEGER_DECIMAL_TYPE
from buyerscope.operators.facts import completeness_predicate, enrich_items, order_lines
from buyerscope.sources.schemas import (
    CATALOGUE_TABLES,
    COLUMNS,
    DELIVERED,
    ITEMS,
    LINE_TABLES,
    PAYMENTS,
    PERSON,
    PURCHASED,
)
from buyerscope.sources.tables import Tables

UNKNOWN_MONTH = "unknown"

_LIFECYCLE_TIMESTAMPS = (
    PURCHASED,
    "order_approved_at",
    "order_delivered_carrier_date",
    DELIVERED,
)
_CLEAN_CONDITIONS = [
    completeness_predicate("shop_orders"),
    "clean_customer",
    *(f"clean_{n}" for n in LINE_TABLES),
]

# The failure predicate for each rule. A ``clean_<line>`` flag is null if the order has no rows in
# that line table, and false if none of its rows there is complete.
RULES = {
    "no_person": f"{PERSON} IS NULL",
    "no_items": f"clean_{ITEMS} IS NULL",
    "no_payments": f"clean_{PAYMENTS} IS NULL",
    "time_order": " OR ".join(
        f"{later} < {earlier}"
        for earlier, later in combinations(_LIFECYCLE_TIMESTAMPS, 2)
    ),
    "not_clean": f"({' AND '.join(_CLEAN_CONDITIONS)}) IS NOT TRUE",
}


def check_orders(tables: Tables) -> DataFrame:
    """Add a ``failed_rules`` column listing the ``RULES`` that each order fails."""
    source_tables = {table: [table] for table in LINE_TABLES} | {
        ITEMS: [ITEMS, *CATALOGUE_TABLES]
    }
    lines_df = union_all(
        df.selectExpr(
            "order_id",
            f"{completeness_predicate(*source_tables[table])} AS clean_{table}",
        )
        for table, df in order_lines(tables, enrich_items(tables, "left")).items()
    )
    clean_flags = to_aliased_columns(
        {f"clean_{table}": f"bool_or(clean_{table})" for table in LINE_TABLES}
    )
    customers_df = tables["shop_customers"].selectExpr(
        "customer_id",
        PERSON,
        f"{completeness_predicate('shop_customers')} AS clean_customer",
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in RULES.items()))
    )
    return (
        tables["shop_orders"]
        .join(customers_df, "customer_id", "left")
        .join(lines_df.groupBy("order_id").agg(*clean_flags), "order_id", "left")
        .select(*COLUMNS["shop_orders"], failed_rules.alias("failed_rules"))
    )


def monthly_failures(checked_df: DataFrame, alert_factor: int) -> DataFrame:
    """Count failures per month and rule; alert above ``alert_factor`` times the historical rate."""
    month = F.format_string("%04d-%02d", F.year(PURCHASED), F.month(PURCHASED))
    has_purchase_date = F.col(PURCHASED).isNotNull()
    failure_counts = (
        F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in RULES
    )
    baseline_window = (
        Window.partitionBy("rule_name", F.col("purchase_month") == UNKNOWN_MONTH)
        .orderBy("purchase_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    orders = F.col("order_count")
    failures = F.col("failed")
    prior_orders, prior_failures = (
        F.sum(count).over(baseline_window) for count in (orders, failures)
    )
    alert = (
        failures.cast(INTEGER_DECIMAL_TYPE) * prior_orders
        > prior_failures.cast(INTEGER_DECIMAL_TYPE) * orders * alert_factor
    )
    return (
        checked_df.groupBy(
            F.when(has_purchase_date, month)
            .otherwise(UNKNOWN_MONTH)
            .alias("purchase_month")
        )
        .agg(F.count("*").alias("order_count"), *failure_counts)
        .unpivot(["purchase_month", "order_count"], list(RULES), "rule_name", "failed")
        .select(
            *("purchase_month", "rule_name", "order_count", "failed"),
            (failures / orders).alias("failed_share"),
            (prior_failures / prior_orders).alias("baseline_share"),
            alert.eqNullSafe(True).alias("alert"),
        )
    )
