"""Tests for reports on small datasets with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from buyerscope.catalog import JOBS
from tests.shops import Shop
from tests.support import assert_same_rows


@pytest.fixture
def shop():
    return Shop()


@pytest.fixture
def run(spark, shop, tmp_path):
    return lambda name, **options: JOBS[name](
        spark, shop.save(tmp_path), **options
    ).collect()


def add_geolocation(shop, zip_prefix, lat, lng):
    coordinates = {"geolocation_lat": lat, "geolocation_lng": lng}
    shop.add("geolocation", geolocation_zip_code_prefix=zip_prefix, **coordinates)


def test_heatmap_floors_coordinates_and_skips_unknown_locations(shop, run):
    add_geolocation(shop, 1, -0.5, 2.0)
    add_geolocation(shop, 2, 3.5, -7.0)
    for customer, zip_prefix in (
        ("south", 1),
        ("between", 1),
        ("between", 2),
        ("nowhere", 3),
    ):
        shop.order(customer, customer_zip_code_prefix=zip_prefix)
    cells = [
        (row.cell_lat, row.cell_lng, row.persons) for row in run("segment_heatmap")
    ]
    assert sorted(cells) == [(-1, 2, 1), (1, -3, 1)]


def test_unmatched_keys_counts_child_rows_and_parent_keys(shop, run):
    order_id = shop.order("u", prices=[1, 2])
    for seller_id in (None, "gone", "gone"):
        shop.add("order_items", order_id=order_id, seller_id=seller_id)
    shop.add("sellers", seller_id="idle")
    counts_by_foreign_key = {row[:2]: row[2:] for row in run("unmatched_keys")}
    assert counts_by_foreign_key["order_items", "seller_id"] == (1, 2, 2, 1)
    assert counts_by_foreign_key["order_items", "order_id"] == (0, 5, 0, 0)


def test_duplicate_count_reflects_join_fan_out(shop, run):
    shop.order("u", prices=[1, 2])
    shop.rows["order_items"].append(shop.rows["order_items"][0])
    shop.rows["order_payments"] *= 2
    shop.order("unreviewed", scores=[])
    assert sorted(run("duplicate_count")) == [
        ("clean", 6, 2, 4),
        ("uncleaned", 7, 3, 4),
    ]


def test_kde_of_two_values_is_mean_of_two_gaussian_kernels(shop, run):
    shop.order("low", prices=[10])
    shop.order("high", prices=[30])
    bandwidth = math.sqrt(200) * 2**-0.2

    def gaussian_kernel(distance):
        return math.exp(-((distance / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )

    endpoint_density = (gaussian_kernel(0) + gaussian_kernel(20)) / 2
    expected = [
        (0, 10.0, endpoint_density),
        (1, 20.0, gaussian_kernel(10)),
        (2, 30.0, endpoint_density),
    ]
    assert_same_rows(run("ltv_density", points=3), expected)


def test_cohort_matrix_by_state_includes_only_indexes_observed_in_state(shop, run):
    for customer, month, state in (
        ("a", 1, "AA"),
        ("a", 3, "BB"),
        ("b", 2, "BB"),
        ("c", 2, "BB"),
    ):
        shop.order(customer, f"2018-0{month}-05", customer_state=state)
    assert sorted(run("cohort_matrix_by_state")) == [
        ("BB", date(2018, 1, 1), [0, 2], [None, 1], [None, None]),
        ("BB", date(2018, 2, 1), [0, 2], [2, None], [1.0, None]),
    ]


def add_purchase(shop, customer, product_ids, **order_kwargs):
    order_id = shop.order(customer, prices=[], **order_kwargs)
    existing_product_ids = {row["product_id"] for row in shop.rows["products"]}
    for product_id in product_ids:
        shop.add("order_items", order_id=order_id, product_id=product_id)
        if product_id not in existing_product_ids:
            shop.add("products", product_id=product_id)


def test_recommends_peer_products_customer_has_not_ordered(shop, run):
    add_purchase(shop, "first", "abc")
    add_purchase(shop, "second", "ad")
    add_purchase(shop, "second", "c", scores=[])
    add_purchase(shop, "third", "e")
    add_purchase(shop, "other cohort", "df", bought="2018-05-01")
    assert sorted(run("product_recommendations", length=2)) == [
        *[("first", 1, "d", 1, 2), ("first", 2, "e", 1, 1)],
        *[("second", 1, "b", 1, 1), ("second", 2, "e", 1, 1)],
        *[("third", 1, "a", 2, 2), ("third", 2, "d", 1, 2)],
    ]


def test_recommends_remaining_products_when_customer_ordered_nearly_all(shop, run):
    product_ids = [f"{i:04}" for i in range(2_502)]
    add_purchase(shop, "all", product_ids)
    add_purchase(shop, "most", product_ids[:-2])
    recommendations = [row[:3] for row in run("product_recommendations")]
    assert sorted(recommendations) == [("most", 1, "2500"), ("most", 2, "2501")]


def test_quality_alert_requires_failure_rate_above_twice_baseline(
    spark, shop, run, tmp_path
):
    for month, unpaid_count in ((1, 1), (2, 2), (3, 4)):
        for i in range(4):
            shop.order(
                "u", f"2017-0{month}-01", payments=[] if i < unpaid_count else [1]
            )
    for order in shop.rows["shop_orders"]:
        order["order_delivered_customer_date"] = datetime(2018, 1, 1)
    shop.add(
        "shop_orders",
        order_purchase_timestamp=None,
        order_approved_at=datetime(2019, 1, 1),
    )
    for _ in range(2):
        rows = run("order_quality_monitor", output_dir=str(tmp_path))
    assert sorted(
        (row[0], *row[2:]) for row in rows if row.rule_name == "no_payments"
    ) == [
        ("2017-01", 4, 1, 0.25, None, False),
        ("2017-02", 4, 2, 0.5, 0.25, False),
        ("2017-03", 4, 4, 1.0, 0.375, True),
        ("unknown", 1, 1, 1.0, None, False),
    ]
    quarantine = spark.read.parquet(
        f"{tmp_path}/order_quality_monitor/quarantine"
    ).collect()
    assert sorted(row.failed_rules for row in quarantine) == [
        *[["no_payments", "not_clean"]] * 7,
        ["no_person", "no_items", "no_payments", "time_order", "not_clean"],
    ]


def test_delivery_routes_count_shipments_and_ignore_missing_values(shop, run):
    add_geolocation(shop, 1, 0.0, 0.0)
    add_geolocation(shop, 2, 0.0, 90.0)
    add_geolocation(shop, 2, 50.0, math.nan)
    shop.order("far", prices=[1, 1], scores=[1, 2], customer_zip_code_prefix=2)
    shop.order("near", "2018-01-01 10:00", delivery=timedelta(hours=-1))
    shop.order(
        "unplaced", scores=[], delivery=timedelta(days=13), customer_zip_code_prefix=3
    )
    expected = ("x", "x", 3, 3.0, 11.0, 2 / 3, 3.25, 6371 * math.pi / 4)
    assert_same_rows(run("delivery_routes"), [expected])
