"""Statistics of the wide order table, computed without building it.

A fact row is one order x item x payment x review, so an order with 2 items and 3 payments has 6.
Within an order these three line tables are independent, so they are pre-aggregated per order
before any join: the number of facts is the product of the line counts, and a sum over the facts is
the line table's own sum times the other two counts. If the 3 payments above add up to 60, the
order's ``payment_value_sum`` is 60 x 2 items x 1 review. Avoiding the join fan-out keeps the cost
linear in the input size, regardless of how many lines an order has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import to_column_map, to_aliased_columns, union_all
from buyerscope.functions.aggregates import FACT_ROWS
from buyerscope.operators.measures import (
    LINE_TABLE_BY_COLUMN,
    ORDER_COLUMNS,
    Measure,
    FactCount,
)
from buyerscope.sources.schemas import (
    CATALOGUE_TABLES,
    CATEGORY,
    COLUMNS,
    CUSTOMER,
    FACT_COLUMNS,
    FACT_TABLES,
    ITEMS,
    PAYMENTS,
    PERSON,
    REVIEW_COMMENTS,
    REVIEWS,
)
from buyerscope.sources.tables import Tables

UNCLEANED_ROWS = "uncleaned_rows"

# Low-cardinality line columns. Grouping by them yields few rows even for the largest order.
_LABELS = {
    "payment_type",
    "review_score",
    "seller_state",
    "product_category_name",
    CATEGORY,
}


class Facts(Protocol):
    """Interface for aggregating fact rows per order, regardless of their source."""

    def per_order(self, *measures: Measure, by: Sequence[str] = ()) -> DataFrame:
        """Group the facts by order and by the item, payment or review columns in ``by``.

        The result has all order and customer columns, ``by``, ``fact_rows`` and the measures.
        """

    def distinct_payments(self) -> Facts:
        """Deduplicate the facts to one row per distinct payment, ignoring items and reviews."""


@dataclass(frozen=True)
class StoredFacts:
    """Clean facts materialized as a wide table, which can be aggregated without joins."""

    rows: DataFrame

    def per_order(self, *measures: Measure, by: Sequence[str] = ()) -> DataFrame:
        # Using aggregates instead of grouping keys lets Spark prune unused order columns.
        order_exprs = {
            column: f"any_value({column})"
            for column in ORDER_COLUMNS
            if column != "order_id"
        }
        measure_exprs = {
            FACT_ROWS: "count(*)",
            **{m.name: m.aggregate for m in measures},
        }
        return self.rows.groupBy("order_id", *by).agg(
            *to_aliased_columns(order_exprs | measure_exprs)
        )

    def distinct_payments(self) -> StoredFacts:
        payment_cols = [
            column
            for column, table in LINE_TABLE_BY_COLUMN.items()
            if table == PAYMENTS
        ]
        return StoredFacts(self.rows.select(*ORDER_COLUMNS, *payment_cols).distinct())


@dataclass(frozen=True)
class SourceFacts:
    """The source DataFrames that join to form the wide table.

    With ``keep_unmatched``, customers without orders and orders without lines are retained.
    Each fact count in ``tallies`` becomes a column; measures cover the facts counted by the first.
    Line tables in ``counted_once`` must have a match, but do not multiply an order's facts.
    """

    customers: DataFrame
    orders: DataFrame
    lines: Mapping[str, DataFrame]
    keep_unmatched: bool = False
    tallies: Sequence[FactCount] = (FactCount(FACT_ROWS),)
    counted_once: Sequence[str] = ()

    def per_order(self, *measures: Measure, by: Sequence[str] = ()) -> DataFrame:
        low_fanout, high_fanout = self._reduce_lines(measures, by)
        if high_fanout:
            # A hot order can have many products or prices. Joining the customers just before such
            # lines forces a shuffle on both sides, which lets Spark split a skewed partition.
            customer_orders = self._join(self.orders, low_fanout).join(
                self.customers, "customer_id"
            )
            joined = self._join(customer_orders, high_fanout)
        else:
            joined = self._join(
                self.orders.join(self.customers, "customer_id"), low_fanout
            )
        result = self._multiply(joined, measures)
        return (
            union_all([result, self._idle_customers()])
            if self.keep_unmatched
            else result
        )

    def distinct_payments(self) -> SourceFacts:
        lines = {**self.lines, PAYMENTS: self.lines[PAYMENTS].distinct()}
        return replace(self, lines=lines, counted_once=(ITEMS, REVIEWS))

    def per_order_id(self, *measures: Measure, by: Sequence[str] = ()) -> DataFrame:
        """Like ``per_order`` on clean facts, using only line tables, for late-arriving orders."""
        low_fanout, high_fanout = self._reduce_lines(measures, by)
        first, *others = low_fanout + high_fanout
        return self._multiply(self._join(first, others), measures)

    def without(self, table: str) -> SourceFacts:
        """Exclude a line table, to count the facts that each of its rows would produce."""
        remaining = {name: df for name, df in self.lines.items() if name != table}
        return replace(self, lines=remaining)

    def _reduce_lines(
        self, measures: Sequence[Measure], by: Sequence[str]
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Pre-aggregate the line tables and split the results by low and high fan-out per order.

        Tables with no column in ``by`` share one aggregation, and therefore one shuffle.
        """
        keys = {
            table: [column for column in by if LINE_TABLE_BY_COLUMN[column] == table]
            for table in self.lines
        }
        unkeyed = [table for table in self.lines if not keys[table]]
        low_fanout = [self._aggregate(unkeyed, [], measures)] if unkeyed else []
        high_fanout = []
        for table, columns in keys.items():
            if columns:
                aggregated = self._aggregate([table], columns, measures)
                (low_fanout if _LABELS.issuperset(columns) else high_fanout).append(
                    aggregated
                )
        return low_fanout, high_fanout

    def _aggregate(
        self, tables: Sequence[str], keys: Sequence[str], measures: Sequence[Measure]
    ) -> DataFrame:
        """Compute the counts and measures of the given line tables per order and ``keys``."""
        count_exprs = {
            _count_column_name(
                table, spec
            ): f"{spec.aggregate} FILTER (WHERE {_count_predicate(table, spec)})"
            for table in tables
            for spec in self.tallies
        }
        primary_spec = self.tallies[0]
        measure_exprs = {
            name: (
                f"{sql} FILTER (WHERE {_count_predicate(table, primary_spec)})"
                if primary_spec.clean_only
                else sql
            )
            for name, table, sql, _ in measures
            if table in tables
        }
        unioned = union_all(
            self.lines[table].withColumn(_line_flag_name(table), F.lit(True))
            for table in tables
        )
        aggregated = unioned.groupBy("order_id", *keys).agg(
            *to_aliased_columns(count_exprs | measure_exprs)
        )
        if self.keep_unmatched:
            return aggregated
        return aggregated.filter(
            " AND ".join(
                f"{_count_column_name(table, primary_spec)} > 0" for table in tables
            )
        )

    def _join(
        self, orders: DataFrame, line_aggregates: Sequence[DataFrame]
    ) -> DataFrame:
        for df in line_aggregates:
            orders = orders.join(
                df, "order_id", "left" if self.keep_unmatched else "inner"
            )
        return orders

    def _multiply(self, joined: DataFrame, measures: Sequence[Measure]) -> DataFrame:
        """Scale line-level counts and sums by the join fan-out to get fact-level totals."""
        exprs = {spec.name: self._combinations(spec) for spec in self.tallies}
        for measure in measures:
            if measure.additive:
                fanout = self._combinations(self.tallies[0], apart_from=measure.line)
                exprs[measure.name] = f"{measure.name} * ({fanout})"
        count_cols = (
            _count_column_name(table, spec)
            for table in self.lines
            for spec in self.tallies
        )
        return joined.withColumns(to_column_map(exprs)).drop(*count_cols)

    def _combinations(self, spec: FactCount, apart_from: str | None = None) -> str:
        excluded = (apart_from, *self.counted_once)
        count_cols = [
            _count_column_name(table, spec)
            for table in self.lines
            if table not in excluded
        ]
        if spec.clean_only:
            is_complete = (
                f"int({_complete_flags_predicate('shop_orders', 'shop_customers')})"
            )
            return " * ".join(
                [is_complete, *(f"coalesce({column}, 0)" for column in count_cols)]
            )
        # An order with no match in a line table still produces one null-padded row.
        return " * ".join(f"greatest({column}, 1)" for column in count_cols) or "1"

    def _idle_customers(self) -> DataFrame:
        buyer_ids = self.orders.select("customer_id").distinct()
        count_exprs = {
            spec.name: F.lit(0 if spec.clean_only else 1) for spec in self.tallies
        }
        return self.customers.join(buyer_ids, "customer_id", "left_anti").withColumns(
            count_exprs
        )


def clean_facts(tables: Tables) -> SourceFacts:
    """Define the fact rows that match in all eight tables and have no missing values."""
    complete = {
        table: filter_complete_rows(tables[table], table) for table in FACT_TABLES
    }
    lines = order_lines(complete, enrich_items(complete, "inner"))
    return SourceFacts(complete["shop_customers"], complete["shop_orders"], lines)


def uncleaned_facts(tables: Tables, *, catalogue: bool = False) -> SourceFacts:
    """Define all fact rows of known persons, including incomplete rows.

    Products and sellers cannot change the row count, so they are only read if ``catalogue`` is set.
    """
    lines = order_lines(
        tables, enrich_items(tables, "left") if catalogue else tables[ITEMS]
    )
    # Explicit not-null filters let the join and the anti join with the orders share a shuffle.
    persons = tables["shop_customers"].filter(
        f"{PERSON} IS NOT NULL AND {CUSTOMER} IS NOT NULL"
    )
    return SourceFacts(persons, tables["shop_orders"], lines, keep_unmatched=True)


def marked_facts(
    tables: Tables,
    count_specs: Sequence[FactCount] = (
        FactCount(FACT_ROWS, clean_only=True),
        FactCount(UNCLEANED_ROWS),
    ),
) -> SourceFacts:
    """Describe clean and uncleaned facts at once, by marking incomplete rows instead of filtering.

    By default ``fact_rows`` and the measures cover an order's clean facts, of which there may be
    none, and ``uncleaned_rows`` counts all its facts.
    """
    flagged = {
        table: tables[table].withColumn(
            _complete_flags_predicate(table), F.expr(completeness_predicate(table))
        )
        for table in FACT_TABLES
    }
    return replace(uncleaned_facts(flagged, catalogue=True), tallies=count_specs)


def purchases(tables: Tables) -> DataFrame:
    """Return all orders of known persons, regardless of status or completeness."""
    persons = tables["shop_customers"].filter(f"{PERSON} IS NOT NULL")
    return tables["shop_orders"].join(persons, CUSTOMER)


def translated_products(tables: Tables, how: str) -> DataFrame:
    """Add the English category name to the products."""
    return tables["products"].join(
        tables["category_translations"], "product_category_name", how
    )


def enrich_items(tables: Tables, how: str) -> DataFrame:
    """Add product and seller columns to the items.

    Both joins directly follow a shuffle, so Spark can split skewed product or seller partitions.
    """
    products = translated_products(tables, how)
    return (
        tables[ITEMS]
        .join(products, "product_id", how)
        .join(tables["sellers"], "seller_id", how)
    )


def order_lines(tables: Tables, items: DataFrame) -> dict[str, DataFrame]:
    """Return the line tables by name: ``items``, payments, and reviews without free text."""
    return {
        ITEMS: items,
        PAYMENTS: tables[PAYMENTS],
        REVIEWS: tables[REVIEWS].drop(*REVIEW_COMMENTS),
    }


def filter_complete_rows(df: DataFrame, table: str) -> DataFrame:
    """Keep the rows of a source table that have no missing values in its fact columns.

    Unlike ``dropna``, simple predicates are pushed down to the Parquet scan.
    """
    return df.filter(completeness_predicate(table))


def completeness_predicate(*tables: str) -> str:
    """Return a SQL predicate checking that no fact column of ``tables`` is null or NaN."""
    columns = [
        column
        for table in tables
        for column in COLUMNS[table]
        if column in FACT_COLUMNS
    ]
    predicates = [f"{column} IS NOT NULL" for column in columns]
    predicates += [
        f"NOT isnan({column})" for column in columns if FACT_COLUMNS[column] == "double"
    ]
    return " AND ".join(predicates)


def _complete_flags_predicate(*tables: str) -> str:
    return " AND ".join(f"{table}_complete" for table in tables)


def _line_flag_name(table: str) -> str:
    return f"is_from_{table}"


def _count_column_name(table: str, spec: FactCount) -> str:
    return f"{table}_{spec.name}"


def _count_predicate(table: str, spec: FactCount) -> str:
    """Return the SQL predicate selecting the rows of a line table that ``spec`` counts."""
    if not spec.clean_only:
        return _line_flag_name(table)
    return _complete_flags_predicate(
        table, *(CATALOGUE_TABLES if table == ITEMS else ())
    )
