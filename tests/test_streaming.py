"""Tests that streams match batch results regardless of micro-batching or a mid-batch crash."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from buyerscope.plans import sql
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.tables import InputError
from buyerscope.streaming import customers, orders
from buyerscope.streaming.arrivals import FileStreamSource
from tests.shops import Shop, write_table
from tests.support import assert_same_rows, connect_duckdb

PARTS = 3


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


@pytest.fixture
def replay(spark, messy_shop, tmp_path, monkeypatch):
    """Run a job on incremental files, crashing once between the upsert and the batch commit."""

    def run_with_restart(job, *tables):
        source = FileStreamSource(str(tmp_path / "landing"), files_per_batch=1)

        def write_part(part):
            for table in tables:
                path = Path(source.landing_dir, f"{table}.parquet", f"{part}.parquet")
                write_table(
                    path, table, read_table_rows(messy_shop, table)[part::PARTS]
                )

        original_upsert = KeyedTable.upsert

        def crash_after_upsert(table, rows, version=None):
            stored_df = original_upsert(table, rows, version)
            if version == 1 and "order_month" not in stored_df.columns:
                raise RuntimeError("made-up crash")
            return stored_df

        write_part(0)
        write_part(1)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", crash_after_upsert)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(spark, messy_shop, str(tmp_path), source)
        write_part(2)
        return job(spark, messy_shop, str(tmp_path), source).collect()

    return run_with_restart


def test_order_state(replay, messy_shop):
    updates = {
        row["update_id"]: row for row in read_table_rows(messy_shop, "order_updates")
    }.values()
    counts = Counter(row["order_id"] for row in updates)
    sorted_updates = sorted(
        updates, key=lambda row: (row["exported_at"], row["update_id"])
    )
    state_columns = (
        "update_id",
        "exported_at",
        "order_status",
        "order_delivered_customer_date",
    )
    latest_by_order = {
        row["order_id"]: [row[column] for column in state_columns]
        for row in sorted_updates
    }
    expected = [
        (order_id, *values, counts[order_id])
        for order_id, values in latest_by_order.items()
    ]
    assert_same_rows(replay(orders.stream_order_state, "order_updates"), expected)


def test_paid_orders(replay, messy_shop):
    payments = read_table_rows(messy_shop, "order_payments")
    expected = []
    for order in read_table_rows(messy_shop, "shop_orders"):
        amounts = [
            row["payment_value"]
            for row in payments
            if row["order_id"] == order["order_id"]
        ]
        non_null_amounts = [value for value in amounts if value is not None]
        order_fields = [
            order[name]
            for name in ("order_id", "customer_id", "order_purchase_timestamp")
        ]
        if amounts:
            expected.append(
                (
                    *order_fields,
                    len(amounts),
                    sum(non_null_amounts) if non_null_amounts else None,
                )
            )
    assert_same_rows(
        replay(orders.stream_paid_orders, "shop_orders", "order_payments"), expected
    )


def test_cohort_counts(replay, messy_shop):
    expected = [
        row[:3]
        for row in connect_duckdb(messy_shop)
        .sql(sql.load_statement("cohort_retention"))
        .fetchall()
    ]
    assert_same_rows(replay(customers.stream_cohort_counts, "shop_orders"), expected)


def test_rfm_metrics(replay, messy_shop):
    facts = connect_duckdb(messy_shop).sql(sql.load_statement("clean_order_facts"))
    expected = facts.aggregate(
        "customer_unique_id, max(order_purchase_timestamp), count(*), sum(payment_value), "
        "stddev_samp(payment_value)"
    )
    assert_same_rows(
        replay(customers.stream_rfm_metrics, "order_payments"), expected.fetchall()
    )


def test_late_arriving_order_moves_customer_to_earlier_cohort(spark, tmp_path):
    shop = Shop()
    shop.order("u", "2018-03-10")
    shop.order("u", "2018-01-10")
    data_dir = shop.save(tmp_path)
    source = FileStreamSource(str(tmp_path / "landing"))
    counts = [
        customers.stream_cohort_counts(spark, data_dir, data_dir, source).collect()
    ]
    for i, order in enumerate(shop.rows["shop_orders"]):
        write_table(
            tmp_path / f"landing/shop_orders.parquet/{i}.parquet",
            "shop_orders",
            [order],
        )
        counts.append(
            sorted(
                customers.stream_cohort_counts(
                    spark, data_dir, data_dir, source
                ).collect()
            )
        )
    january = date(2018, 1, 1)
    march = date(2018, 3, 1)
    assert counts == [[], [(march, 0, 1)], [(january, 0, 1), (january, 2, 1)]]


def test_stream_source_defaults_to_input_dir(spark, sample_shop):
    order_ids = {
        row["order_id"] for row in read_table_rows(sample_shop, "order_updates")
    }
    assert orders.stream_order_state(spark, sample_shop).count() == len(order_ids)


def test_updates_are_deduplicated_across_batches(spark, tmp_path):
    update = Shop().add("order_updates")
    for part in range(8):
        path = tmp_path / "order_updates.parquet" / f"{part}.parquet"
        write_table(path, "order_updates", [update] * 500)
    states_df = orders.stream_order_state(
        spark, str(tmp_path), arrivals=FileStreamSource(files_per_batch=5)
    )
    assert [row.update_count for row in states_df.collect()] == [1]


def test_restart_reuses_initial_customer_snapshot(spark, tmp_path):
    shop = Shop()
    source = FileStreamSource(str(tmp_path / "landing"))
    shop.order("u", "2018-01-10")
    shop.order("u", "2018-02-10")
    for i, order in enumerate(shop.rows["shop_orders"]):
        path = Path(source.landing_dir, "shop_orders.parquet", f"{i}.parquet")
        write_table(path, "shop_orders", [order])
        counts_df = customers.stream_cohort_counts(
            spark, shop.save(tmp_path), str(tmp_path), source
        )
        shop.rows["shop_customers"][1]["customer_unique_id"] = "someone else"
    assert sorted(counts_df.collect()) == [
        (date(2018, 1, 1), 0, 1),
        (date(2018, 1, 1), 1, 1),
    ]


def test_stream_input_missing_required_column_is_rejected(spark, tmp_path):
    path = f"{Shop().save(tmp_path)}/order_updates.parquet"
    pq.write_table(pq.read_table(path).drop_columns("order_status"), path)
    with pytest.raises(InputError, match="order_updates lacks .*order_status"):
        orders.stream_order_state(spark, str(tmp_path))
