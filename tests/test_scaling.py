"""Test properties that only matter at scale: data skew, join fan-out, pushdown and query plans."""

import re

import pytest
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import fact_rows
from buyerscope.operators import geography, reports, rfm, wide
from buyerscope.operators.facts import clean_facts, uncleaned_facts
from buyerscope.operators.hot_orders import find_hot_orders
from buyerscope.operators.item_exports import parse_item_lines
from buyerscope.operators.measures import total
from buyerscope.operators.profiles import CLIENT_FEATURES, build_profiles
from buyerscope.plans import sql
from buyerscope.runtime import materialize
from buyerscope.session import temporary_settings
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import LINE_TABLES, SOURCE_TABLES
from buyerscope.sources.tables import Marketplace
from tests.shops import ITEM_HEADER, Shop
from tests.support import assert_matches_sql, get_final_plan

# Simulate large data: disable auto-broadcast and make AQE treat a few KB as a large partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
ROWS = 30_000


@pytest.fixture(scope="module")
def one_order(spark, tmp_path_factory):
    shop = Shop()
    shop.order("u", payments=["0.03"])
    shop.add("geolocation")
    return Marketplace(spark, shop.save(tmp_path_factory.mktemp("one")))


def with_hot_key(tables, hot_table, hot_column):
    """Scale up a one-order dataset so a third of ``hot_table`` shares one ``hot_column`` value."""
    scaled_tables = {"category_translations": tables["category_translations"]}
    for name in set(SOURCE_TABLES) - set(scaled_tables):
        df = tables[name].withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(ROWS))))
        for column in df.columns:
            key_expr = (
                "IF(n % 3 = 0, 1, n)"
                if (name, column) == (hot_table, hot_column)
                else "n"
            )
            if column.endswith("_prefix"):
                df = df.withColumn(column, F.expr(f"bigint({key_expr})"))
            elif column.endswith("_id") and column != "order_item_id":
                df = df.withColumn(column, F.expr(f"md5(string({key_expr}))"))
        scaled_tables[name] = materialize(df.repartition(8, "n").drop("n"))
    return scaled_tables


def per_person(tables):
    return rfm.compute_value_metrics(clean_facts(tables).per_order(*rfm.VALUE_INPUT))


def per_customer(tables):
    return reports.compute_lifetime_values(
        clean_facts(tables).per_order(total("price"))
    )


def per_product(tables):
    return reports.correlate_listings_with_orders(
        clean_facts(tables).per_order(by=reports.LISTING_COLUMNS)
    )


def locations(tables):
    return geography.person_locations(
        uncleaned_facts(tables).per_order(), tables["geolocation"]
    )


@pytest.mark.parametrize(
    "table, column, queries",
    [
        ("order_items", "product_id", [per_person, per_product, wide.all_fact_rows]),
        ("order_items", "seller_id", [per_person, wide.located_fact_rows]),
        ("order_items", "order_id", [per_product]),
        ("shop_orders", "customer_id", [per_customer, locations, wide.all_fact_rows]),
        (
            "shop_customers",
            "customer_zip_code_prefix",
            [locations, wide.located_fact_rows],
        ),
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, one_order, table, column, queries):
    tables = with_hot_key(one_order, table, column)
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        for query in queries:
            plan = get_final_plan(query(tables).select(F.max(F.xxhash64("*"))))
            assert re.search(rf"Join\(skew=true\) \[{column}#", plan), query.__name__


def test_large_export_file_triggers_aqe_skew_join(spark):
    lines_df = spark.range(0, ROWS, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'huge', string(id DIV 300)) AS file_name",
        "IF(id = 0 OR id % 300 = 1, 1, id + 1) AS line_no",
        f"IF(line_no = 1, '{ITEM_HEADER}', md5(string(id))) AS line_text",
    )
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert "Join(skew=true) [file_name#" in get_final_plan(
            parse_item_lines(lines_df)
        )


@pytest.mark.parametrize(
    "name, build",
    [
        ("order_facts", wide.all_fact_rows),
        ("clean_order_facts", wide.complete_fact_rows),
        ("order_facts_geo", wide.located_fact_rows),
    ],
)
def test_splitting_hot_orders_preserves_wide_table_rows(spark, messy_shop, name, build):
    tables = Marketplace(spark, messy_shop)
    hot_orders = find_hot_orders(tables, rows_per_slice=2).collect()
    assert {order.line for order in hot_orders} == set(LINE_TABLES)
    assert_matches_sql(
        build(tables, rows_per_slice=2), messy_shop, sql.load_statement(name)
    )


def test_clean_facts_pushes_down_filters_and_uses_only_inner_joins(spark, sample_shop):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            clean_facts(Marketplace(spark, sample_shop)).per_order().agg(fact_rows())
        )
    assert re.search(
        r"PushedFilters: \[[^\]]*IsNotNull\(order_delivered_customer_date\)", plan
    )
    assert not re.search("review_comment|Outer|Cartesian|NestedLoop|Python", plan)


def test_location_ranking_uses_partial_window_group_limit(spark, sample_shop):
    orders = clean_facts(Marketplace(spark, sample_shop)).per_order()
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(reports.rank_locations_by_volume(orders, 10)),
    )


def test_label_encodings_are_broadcast_only_below_threshold(spark, sample_shop):
    profiles = build_profiles(
        clean_facts(Marketplace(spark, sample_shop)), CLIENT_FEATURES
    ).persons
    assert "hashpartitioning" not in get_final_plan(profiles.select("*"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_final_plan(profiles.select("*"))


@pytest.mark.parametrize(
    "build", [wide.all_fact_rows, wide.complete_fact_rows, wide.located_fact_rows]
)
def test_hot_order_is_split_across_partitions_with_default_settings(
    spark, tmp_path, build
):
    shop = Shop()
    shop.order("u", prices=[1] * 400, payments=[1] * 20)
    facts_df = build(Marketplace(spark, shop.save(tmp_path)), rows_per_slice=100)
    sizes = [
        size for _, size in facts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8_000 and max(sizes) <= 1_000


def get_shuffled_columns(df):
    """Run a query and return the schema of each exchange directly above a Parquet scan."""
    df.collect()
    schemas = []

    def visit(node, exchange_schema):
        name = node.nodeName()
        if name.startswith("Scan parquet") and exchange_schema:
            schemas.append(exchange_schema)
        if "Exchange" in name or "Join" in name:
            exchange_schema = (
                node.schema().simpleString() if "Exchange" in name else None
            )
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in [node.plan()] if "QueryStage" in name else children:
            visit(child, exchange_schema)

    visit(df._jdf.queryExecution().executedPlan().executedPlan(), None)
    return schemas


def test_batch_join_does_not_shuffle_stored_table(spark, tmp_path):
    stored_df = spark.range(ROWS).selectExpr("string(id) AS key", "id AS n")
    batch_df = spark.range(2).selectExpr("string(id) AS key")
    output = JobOutput(spark, str(tmp_path / "it's 100%"), "job")
    bucketed_table = output.bucketed_once("static", "key", lambda: stored_df)
    keyed_table = KeyedTable(
        spark, output.path("keyed"), dict(stored_df.dtypes), ["key"]
    )
    for _ in range(2):
        keyed_table.upsert(stored_df)
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert get_shuffled_columns(
            batch_df.join(output.write_table("plain", stored_df), "key")
        )
        for df in (bucketed_table.join_to(batch_df), keyed_table.matching(batch_df)):
            assert get_shuffled_columns(df) == [] and sorted(df.collect()) == [
                ("0", 0),
                ("1", 1),
            ]
    assert bucketed_table.near(batch_df).count() < ROWS / 3
    assert spark.catalog.listTables() == []
