"""Pearson correlation matrices computed in two passes: means first, then centred products."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.functions.aggregates import FACT_ROWS, row_mean
from buyerscope.functions.dates import delivery_days
from buyerscope.operators.facts import Facts
from buyerscope.operators.measures import LINE_TABLE_BY_COLUMN, covariance, total
from buyerscope.runtime import materialize
from buyerscope.sources.schemas import ITEMS

DELIVERY_TIME = "delivery_time"


def correlation_matrix(
    df: DataFrame,
    features: Sequence[str],
    weight: str = "1",
    covariance_cols: Mapping[tuple[str, str], str] | None = None,
) -> DataFrame:
    """Compute pairwise correlations between the non-null features of a materialized DataFrame.

    The result is null for a feature that is constant or has an infinite value. A row may hold the
    pre-aggregated means of ``weight`` observations. In that case, ``covariance_cols`` maps feature
    pairs to their within-group covariance columns, for the pairs that have one.
    """
    centred_df = _centre_features(
        df.withColumn("observations", F.expr(weight).cast("double")), features
    )
    pairs = list(combinations_with_replacement(features, 2))
    product_exprs = (
        f"sum(observations * ({a} * {b} + {(covariance_cols or {}).get((a, b), 0)}))"
        for a, b in pairs
    )
    [sums] = centred_df.selectExpr(*product_exprs).collect()
    scatter = {frozenset(pair): value or 0.0 for pair, value in zip(pairs, sums)}

    def compute_correlation(a: str, b: str) -> float | None:
        scale = math.sqrt(scatter[frozenset([a])] * scatter[frozenset([b])])
        if not 0 < scale < math.inf:
            return None
        return max(-1.0, min(1.0, scatter[frozenset([a, b])] / scale))

    return create_local_df(
        df.sparkSession,
        ((a, b, compute_correlation(a, b)) for a in features for b in features),
        "feature_a string, feature_b string, correlation double",
    )


def fact_correlations(facts: Facts, features: Sequence[str]) -> DataFrame:
    """Compute correlations among fact columns and ``DELIVERY_TIME`` over all clean fact rows.

    Payments and reviews are pre-aggregated to per-order means and covariances. The result is exact,
    because within an order they are independent of each other and of the items.
    """
    item_features = [
        name for name in features if LINE_TABLE_BY_COLUMN.get(name) == ITEMS
    ]
    averaged_features = [
        name
        for name in features
        if name in LINE_TABLE_BY_COLUMN and name not in item_features
    ]
    covariances = {
        (a, b): covariance(a, b)
        for a, b in combinations_with_replacement(averaged_features, 2)
        if LINE_TABLE_BY_COLUMN[a] == LINE_TABLE_BY_COLUMN[b]
    }
    covariance_cols = {pair: measure.name for pair, measure in covariances.items()}
    features_df = (
        facts.per_order(
            *map(total, averaged_features), *covariances.values(), by=item_features
        )
        .withColumns({name: row_mean(name) for name in averaged_features})
        .withColumn(DELIVERY_TIME, delivery_days())
        .selectExpr(FACT_ROWS, *features, *covariance_cols.values())
    )
    return correlation_matrix(
        materialize(features_df), features, FACT_ROWS, covariance_cols
    )


def _centre_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Centre each feature by subtracting its mean, weighted by ``observations``."""
    # Clamp the mean to [min, max] so floating-point error cannot shift it for a constant feature.
    mean_template = "least(greatest(sum(observations * {0}) / sum(observations), min({0})), max({0}))"
    [means] = df.selectExpr(
        *(mean_template.format(f"double({name})") for name in features)
    ).collect()
    return df.withColumns(
        {name: F.col(name).cast("double") - mean for name, mean in zip(features, means)}
    )
