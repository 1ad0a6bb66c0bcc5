"""Behavioural features per person, and label encodings for the categorical features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import to_aliased_columns
from buyerscope.functions.aggregates import FACT_ROWS, most_frequent, row_mean
from buyerscope.functions.dates import elapsed_seconds
from buyerscope.operators.facts import Facts
from buyerscope.operators.measures import highest, lowest, total
from buyerscope.operators.ranking import RangePartitionedTable
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources.schemas import CATEGORY, MONEY_TOTAL, PERSON, PURCHASED

AMOUNTS = ("payment_value", "payment_installments", "price", "review_score")
PROFILE_INPUT = tuple(
    agg_func(amount) for amount in AMOUNTS for agg_func in (lowest, highest, total)
)

# Maps each feature to a SQL expression over the output of ``aggregate_profiles``.
CLIENT_FEATURES = {
    "total_orders": "orders",
    "avg_payment": "payment_value_mean",
    "max_installments": "payment_installments_max",
    "total_spent": f"CAST(price_sum AS {MONEY_TOTAL})",
    "avg_review": "review_score_mean",
    "order_duration": "life_span",
}
EXTENDED_FEATURES = {
    "num_orders": FACT_ROWS,
    **{
        f"{amount}_{stat}": f"{amount}_{stat}"
        for amount in AMOUNTS
        for stat in ("min", "max", "mean")
    },
    "life_span": "life_span",
}
FAVOURITES = {"favorite_category": CATEGORY, "main_city": "customer_city"}
CODES = {"favorite_category": "category_code", "main_city": "city_code"}

# The extended features that remain after dropping correlated ones.
INDEPENDENT_FEATURES = (
    "num_orders",
    "price_mean",
    "review_score_mean",
    "life_span",
    "category_code",
    "city_code",
)

# Metrics aggregated in two stages, mapped to the function that merges their partial results.
_PARTIAL_AGGREGATES = {
    "orders": "sum",
    FACT_ROWS: "sum",
    "first_purchase": "min",
    "last_purchase": "max",
    **{
        f"{amount}_{stat}": stat for amount in AMOUNTS for stat in ("min", "max", "sum")
    },
}


class Profiles(NamedTuple):
    """One profile row per person, and the label encodings as (feature, value, code)."""

    persons: DataFrame
    codes: DataFrame


def group_facts_for_profiles(facts: Facts) -> DataFrame:
    """Aggregate all amounts by order and category, as input for ``aggregate_profiles``."""
    return facts.per_order(*PROFILE_INPUT, by=[CATEGORY])


def aggregate_profiles(groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``group_facts_for_profiles`` by key: counts, amounts, life span and favourites.

    Rows are pre-aggregated by key, city and category, so finding the most frequent city and
    category reads only a few rows per key, regardless of how many orders the key has.
    """
    aggregated_df = merge_partial_aggregates(
        compute_partial_aggregates(groups_df, keys), keys
    )
    return aggregated_df.withColumn(
        "life_span", elapsed_seconds("first_purchase", "last_purchase")
    )


def compute_partial_aggregates(
    groups_df: DataFrame,
    keys: Sequence[str],
    metrics: Iterable[str] = tuple(_PARTIAL_AGGREGATES),
) -> DataFrame:
    """Pre-aggregate ``group_facts_for_profiles`` into ``metrics`` by key, city and category."""
    return (
        _with_aggregate_inputs(groups_df)
        .groupBy(*keys, *FAVOURITES.values())
        .agg(*_merge_aggregate_exprs(metrics))
    )


def merge_partial_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by all or a subset of their keys, and add means and favourites."""
    merge_exprs = _merge_aggregate_exprs(
        name for name in _PARTIAL_AGGREGATES if name in partials_df.columns
    )
    frequencies = {
        f"{name}_rows": F.sum(FACT_ROWS).over(Window.partitionBy(*keys, column))
        for name, column in FAVOURITES.items()
    }
    favourites = [
        most_frequent(column, f"{name}_rows").alias(name)
        for name, column in FAVOURITES.items()
    ]
    means = {f"{amount}_mean": row_mean(amount) for amount in AMOUNTS}
    return (
        partials_df.repartition(*keys)
        .withColumns(frequencies)
        .groupBy(*keys)
        .agg(*merge_exprs, *favourites)
        .withColumns(means)
    )


def build_label_encodings(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign consecutive codes from 0 to each feature's distinct values, in code-point order."""
    values_df = df.unpivot([], list(features), "feature", "value").distinct()
    partitioned = RangePartitionedTable(
        values_df.withColumns(
            {name: _is_feature(name).cast("int") for name in features}
        ),
        ["feature", "value"],
        features,
    )
    ranked_df = partitioned.with_running_totals(
        partitioned.rows, {name: name for name in features}
    )
    value_rank = F.coalesce(
        *(F.when(_is_feature(name), F.col(name)) for name in features)
    )
    return materialize_as_parquet(
        ranked_df.select("feature", "value", (value_rank - 1).cast("int").alias("code"))
    )


def encode_labels(
    df: DataFrame, encodings_df: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Label-encode features, given a feature-to-output-column mapping; unseen values get null.

    ``encodings_df`` should come from ``materialize_as_parquet``. Spark broadcasts it if it is small
    enough, and otherwise splits skewed join partitions.
    """
    for feature, column in output_columns.items():
        lookup_df = encodings_df.filter(_is_feature(feature)).selectExpr(
            f"value AS {feature}", f"code AS {column}"
        )
        df = df.join(lookup_df, feature, "left")
    return df


def build_profiles(facts: Facts, features: Mapping[str, str]) -> Profiles:
    """Compute each person's ``features``, favourite category and city, and label codes for both."""
    summary_df = aggregate_profiles(group_facts_for_profiles(facts), [PERSON])
    feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
    persons_df = materialize_as_parquet(
        summary_df.selectExpr(PERSON, *feature_exprs, *FAVOURITES)
    )
    encodings_df = build_label_encodings(persons_df, list(CODES))
    encoded_df = encode_labels(persons_df, encodings_df, CODES).selectExpr(
        *persons_df.columns, *CODES.values()
    )
    return Profiles(encoded_df, encodings_df)


def _merge_aggregate_exprs(metrics: Iterable[str]) -> list[Column]:
    return to_aliased_columns(
        {name: f"{_PARTIAL_AGGREGATES[name]}({name})" for name in metrics}
    )


def _with_aggregate_inputs(groups_df: DataFrame) -> DataFrame:
    # Count a multi-category order only once, under its first category.
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY)) == 1
    )
    return groups_df.withColumns(
        {
            "orders": is_first.cast("int"),
            "first_purchase": F.col(PURCHASED),
            "last_purchase": F.col(PURCHASED),
            "payment_installments_min": F.col("payment_installments_min").cast("int"),
            "payment_installments_max": F.col("payment_installments_max").cast("int"),
        }
    )


def _is_feature(feature: str) -> Column:
    return F.expr(f"feature = '{feature}'")
