"""Test the repeat purchase curve and forecast against hand-computed and brute-force results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from buyerscope.frames import create_local_df
from buyerscope.models import forecast
from buyerscope.plans import cohorts
from buyerscope.plans.inputs import read_uncleaned_facts
from tests.shops import Shop
from tests.support import assert_same_rows, run_reference_sql


def test_repeat_purchase_curve_censors_recent_customers(spark, tmp_path):
    shop = Shop()
    for person_id, days in {"back": (1, 1, 11, 21), "lost": (1,), "new": (19,)}.items():
        for day in days:
            shop.order(person_id, f"2018-01-{day:02}")
    curve = cohorts.repeat_purchase_curve(spark, shop.save(tmp_path))
    assert sorted(curve.collect()) == [(2, 3, 0, 0.0), (10, 2, 1, 0.5), (20, 1, 0, 0.5)]


def test_snapshot_features_do_not_leak_future_orders(spark, messy_shop):
    orders = (
        run_reference_sql(messy_shop, "uncleaned_facts")
        .dropna(subset="order_purchase_timestamp")
        .groupby(["customer_unique_id", "order_id"])
        .agg(
            bought=("order_purchase_timestamp", "first"), paid=("payment_value", "mean")
        )
    )
    horizon, expected = pd.Timedelta(days=70), []
    for snapshot in forecast.SNAPSHOTS:
        cutoff = orders.bought.max() - snapshot * horizon
        for person_id, person_orders in orders.groupby("customer_unique_id"):
            if not (history := person_orders[person_orders.bought <= cutoff]).empty:
                ages = (cutoff - history.bought).dt.days
                features = (
                    ages.min(),
                    ages.max(),
                    len(history),
                    max(0, history.paid.mean()),
                )
                repurchased = person_orders.bought.between(
                    cutoff, cutoff + horizon, inclusive="right"
                ).any()
                expected.append(
                    (snapshot, person_id, *map(math.log1p, features), int(repurchased))
                )
    actual = forecast.build_snapshots(
        read_uncleaned_facts(spark, messy_shop), horizon.days
    )
    assert_same_rows(actual.collect(), expected)


def test_auc_matches_pairwise_concordance(spark):
    rng = random.Random(5)
    scores = np.array(
        [rng.randrange(20) / 20 + rng.randrange(3) / 1e9 for _ in range(300)]
    )
    labels = np.array([rng.random() < score for score in scores])
    rows = zip(scores.tolist(), labels.astype(int).tolist())
    scored_df = create_local_df(
        spark, rows, f"{forecast.PROBABILITY} double, returned int"
    )
    pair_signs = np.sign(scores[labels, None] - scores[~labels])
    [metrics] = forecast.evaluate_forecast(scored_df).collect()
    assert metrics == pytest.approx(
        (300, labels.sum(), scores.sum(), (pair_signs.mean() + 1) / 2)
    )
