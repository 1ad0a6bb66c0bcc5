"""Tests for segments, risk labels and cohorts against hand-calculated results."""

from datetime import date

import pandas as pd
import pytest
from buyerscope.plans import cohorts, maps, risk
from tests.shops import Shop
from tests.support import read_records


@pytest.fixture(scope="module")
def eight_persons(tmp_path_factory):
    """Fact row payments total 1,000, so two customers fall exactly on an ABC threshold."""
    shop = Shop()
    shop.order("u1", "2018-01-05 10:00", [400])
    shop.order("u1", "2018-03-10 09:00", [100])
    shop.order("u2", "2018-01-20 23:00", [100], prices=[1, 2])
    shop.order("u3", "2018-01-31 23:30", [40])
    shop.order("u3", "2018-02-01 00:30", [60])
    shop.order("u4", "2018-02-14 12:00", [90])
    shop.order("u5", "2018-02-28 18:00", [60])
    shop.order("u6", "2018-03-01 08:00", [20])
    shop.order("u7", "2018-03-30 13:00", [20])
    shop.order("u8", "2018-03-31 12:00", [10])
    return shop.save(tmp_path_factory.mktemp("eight"))


def collect_by_person(df, *columns):
    return [
        tuple(row)
        for row in df.orderBy("customer_unique_id").select(*columns).collect()
    ]


def save_shop_with_payments(data_dir, *payments):
    shop = Shop()
    for i, amounts in enumerate(payments):
        shop.order(f"u{i}", payments=amounts)
    return shop.save(data_dir)


def test_activity_method_returns_expected_rfm_labels(spark, eight_persons):
    result_df = risk.rfm_labels_uncleaned(spark, eight_persons)
    assert collect_by_person(
        result_df, "recency", "rfm_code", "rfm_weighted", "risk_code"
    ) == [
        (21, "343", 3.3, 1),
        (69, "113", 1.4, 3),
        (58, "143", 2.3, 2),
        (45, "211", 1.5, 3),
        (30, "311", 2.0, 2),
        (30, "311", 2.0, 2),
        (0, "411", 2.5, 2),
        (0, "411", 2.5, 2),
    ]


def test_cohort_matrix_returns_expected_counts(spark, eight_persons):
    matrix = cohorts.cohort_matrix(spark, eight_persons).collect()
    assert {row.cohort_month: row.persons for row in matrix} == {
        date(2018, 1, 1): [3, 1, 1],
        date(2018, 2, 1): [2, None, None],
        date(2018, 3, 1): [3, None, None],
    }


def test_risk_label_refresh_is_idempotent(spark, messy_shop, tmp_path):
    first_df, second_df = (
        risk.refresh_risk_labels(spark, messy_shop, str(tmp_path)) for _ in range(2)
    )
    assert {row.change_kind for row in first_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.change_kind for row in second_df.collect()} == {"kept"}
    assert collect_by_person(first_df, "risk_code") == collect_by_person(
        second_df, "risk_code"
    )


def test_state_partition_can_be_read_independently(spark, messy_shop, tmp_path):
    result_df = cohorts.cohort_retention_by_state(spark, messy_shop, str(tmp_path))
    partition_df = spark.read.parquet(
        f"{tmp_path}/cohort_retention_by_state/retention/state=BB"
    )
    assert (
        sorted(partition_df.collect())
        == sorted(result_df.where("customer_state = 'BB'").collect())
        != []
    )


def test_geo_points_weight_cities_equally_and_omit_customer_ids(spark, tmp_path):
    shop = Shop()
    shop.order("located", customer_zip_code_prefix=1)
    shop.order("unlocated", customer_zip_code_prefix=2)
    for city, latitude in (("a", 0.0), ("a", 2.0), ("b", 10.0), ("c", float("nan"))):
        shop.add("geolocation", geolocation_city=city, geolocation_lat=latitude)
    maps.segment_geo_points(spark, shop.save(tmp_path), str(tmp_path))
    records = read_records(tmp_path / "segment_geo_points" / "points")
    assert {record["geolocation_lat"] for record in records} == {5.5, None}
    assert set(records[0]) == {
        "churn_risk",
        "segment",
        "geolocation_lat",
        "geolocation_lng",
    }


def test_retention_by_state_accepts_arbitrary_state_strings(spark, tmp_path):
    shop = Shop()
    states = ["", "../..", "é" * 300, "é" * 301]
    for state in states:
        for purchase_date in ("2018-01-10", "2018-02-10"):
            shop.order(state, purchase_date, customer_state=state)
    result = cohorts.cohort_retention_by_state(spark, shop.save(tmp_path)).collect()
    assert sorted(row.customer_state for row in result) == sorted(states * 2)


def test_risk_migration_fills_inactive_months_after_outlier_date(spark, tmp_path):
    shop = Shop()
    shop.order("stray", "1970-01-01")
    shop.order("recent", "2018-01-10")
    transitions = sorted(
        risk.monthly_risk_migration(spark, shop.save(tmp_path)).collect()
    )
    assert transitions[0] == (date(1970, 1, 31), "new", "high", 1)
    assert [row[1:] for row in transitions[1:-1]] == [("high", "high", 1)] * 48 * 12
    assert transitions[-1] == (date(2018, 1, 31), "new", "low", 1)
