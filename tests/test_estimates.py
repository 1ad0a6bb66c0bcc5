"""Test that approximate jobs stay within their documented error bounds."""

import random
from decimal import Decimal

import numpy as np
import pytest

from buyerscope.frames import create_local_df
from buyerscope.operators import estimates
from buyerscope.plans import cohorts, sql
from tests.support import connect_duckdb

SHOPS = ["sample_shop", "messy_shop", "empty_shop"]


def assert_edges_are_close(edges, metrics):
    assert len(edges) == (9 if len(metrics) else 0)
    for measure, quartile, count, edge in edges:
        values = np.sort(metrics[measure].astype(float))
        ranks = 1 + np.flatnonzero(values == edge)
        assert count == len(values)
        assert np.abs(ranks - count * quartile / 4).min() <= 0.001 * count + 1


def assert_classes_are_close(rows):
    spend = np.array([int(row.monetary * 100) for row in rows])
    classes = [
        label for _, label in sorted({(-row.monetary, row.abc_class) for row in rows})
    ]
    assert classes == sorted(classes) and len(classes) == len(set(spend))
    for amount, row in zip(spend, rows):
        if spend.sum() <= 0:
            assert row.abc_class == "C"
            continue
        start = 100 * spend[spend > amount].sum() / spend.sum()
        end = 100 * spend[spend >= amount].sum() / spend.sum()
        first, last = np.searchsorted(
            [80, 95], [min(start, end) - 0.5, max(start, end) + 0.5]
        )
        assert row.abc_class in "ABC"[first : last + 1]


def test_quartile_edges_within_tolerance_beyond_sketch_capacity(spark):
    rfm_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "1 + pmod(hash(id), 700) AS recency",
        "TIMESTAMP_NTZ '2018-10-01' - make_dt_interval(recency) AS last_purchase",
        "1 + id DIV 70000 AS frequency",
        "CAST(pow(pmod(hash(id, 1), 9999), 2) / 100 AS decimal(28,2)) AS monetary",
    )
    assert_edges_are_close(
        estimates.approx_quartile_edges(rfm_df).collect(), rfm_df.toArrow().to_pandas()
    )


@pytest.mark.parametrize(
    "cents",
    [
        [random.Random(n).randrange(10**12, 10**12 + 10**6) for n in range(3000)],
        [random.Random(n).randrange(-60, 99) for n in range(3000)],
        [500] * 1000 + list(range(1000)),
        [10**9, 1, 1],
        [5, -5],
        [-1, -2],
    ],
    ids=[
        "close together",
        "around zero",
        "common value",
        "one giant",
        "zero total",
        "losses",
    ],
)
def test_abc_classes_handle_edge_case_distributions(spark, cents):
    spend_df = create_local_df(
        spark, [(Decimal(c) / 100,) for c in cents], "monetary decimal(28,2)"
    )
    assert_classes_are_close(estimates.threshold_abc_classes(spend_df).collect())


@pytest.mark.parametrize("shop", SHOPS)
def test_approx_active_customers_within_tolerance(spark, request, shop):
    folder = request.getfixturevalue(shop)
    expected = sorted(
        connect_duckdb(folder).sql(sql.load_statement("active_customers")).fetchall()
    )
    actual = sorted(cohorts.approx_active_customers(spark, folder).collect())
    for estimate, (*group_key, count) in zip(actual, expected, strict=True):
        assert list(estimate[:4]) == group_key
        assert (
            abs(estimate.persons - count) <= max(2, 0.05 * count)
            and estimate.persons >= 1
        )
