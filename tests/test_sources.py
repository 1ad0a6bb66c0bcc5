"""Tests for reading exports, validating inputs and writing results."""

import random
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from buyerscope.catalog import JOBS
from buyerscope.frames import create_local_df
from buyerscope.plans import ingestion, quality, risk
from buyerscope.session import temporary_settings
from buyerscope.sources.csv_files import read_csv, write_csv
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import (
    COLUMNS,
    MONEY,
    REVIEW_COMMENTS,
    SOURCE_TABLES,
    TIME,
    to_ddl,
)
from buyerscope.sources.tables import InputError, Marketplace
from tests.shops import EDGE_CASE_TEXTS, Shop
from tests.support import assert_same_rows, run_reference_sql

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)
MIXED_TYPE_COLUMNS = {
    "text": "string",
    "time": TIME,
    "amount": MONEY,
    "measure": "double",
}


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = (*EDGE_CASE_TEXTS, None, "long " * 10_000, "\ttab", '"', "\r", "\\N")
    rng, special_chars = random.Random(3), "\",\\\r\n \t#'\0\x1f\x85\u2028\ufeffa"
    texts += tuple("".join(rng.choices(special_chars, k=n % 6)) for n in range(20_000))
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 123456)
    rows = [(text, timestamp, Decimal("-0.01"), 0.1 + 0.2) for text in texts] + [
        (None,) * 4
    ] * 2
    write_csv(
        create_local_df(spark, rows, to_ddl(MIXED_TYPE_COLUMNS)), str(tmp_path / "out")
    )
    loaded_df = read_csv(
        spark, str(tmp_path / "out"), MIXED_TYPE_COLUMNS, empty_is_null=False
    )
    assert_same_rows(loaded_df.collect(), rows)


@pytest.mark.parametrize("start, line_end", [("", "\n"), ("\ufeff", "\r\n")])
def test_csv_columns_are_matched_by_name(spark, tmp_path, start, line_end):
    lines = [
        ",measure,amount.1,amount,time,text",
        '0,NaN,9,1.50,2018-01-02 03:04:05,""',
        "",
    ]
    (tmp_path / "in.csv").write_bytes((start + line_end.join(lines)).encode())
    assert read_csv(spark, str(tmp_path / "in.csv"), MIXED_TYPE_COLUMNS).collect() == [
        (None, datetime(2018, 1, 2, 3, 4, 5), Decimal("1.5"), None)
    ]


@pytest.fixture(params=["128m", "1k"])
def split_size(request, spark):
    overrides = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, overrides):
        yield request.param


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, split_size, line_end
):
    texts = [" x ", 'a, "b"', "two\nlines", '"\n"\n\n', "number,text"] * 200
    texts[300], texts[600] = "many\r\n" * 900, "wide" * 900 + "\n"
    rows = list(enumerate(texts))
    source_pdf = pd.DataFrame(rows, columns=["number", "text"])
    source_pdf.to_csv(tmp_path / "in.csv", lineterminator=line_end)
    loaded_df = read_csv(
        spark, str(tmp_path / "in.csv"), {"number": "int", "text": "string"}
    )
    assert (loaded_df.rdd.getNumPartitions() > 20) == (split_size == "1k")
    assert sorted(loaded_df.collect()) == rows


@pytest.mark.parametrize(
    "lines, error",
    [
        ("   \n", "MALFORMED"),
        ("1,2,3\n", "MALFORMED"),
        ('1,"open\n', "ends inside a quoted value"),
        ('1,5" disk\n2,3" disk\n', "stray quote"),
        ('1,5" disk\n' + "2,x\n" * 600 + '2,3" disk\n', "stray quote"),
    ],
    ids=["spaces", "extra field", "open quote", "stray quotes", "distant stray quotes"],
)
def test_malformed_csv_raises_same_error_at_any_split_size(
    spark, tmp_path, split_size, lines, error
):
    # The malformed lines are synthetic test data.
    (tmp_path / "in.csv").write_text("a,b\n" + "1,x\n" * 700 + lines + "1,x\n" * 700)
    with pytest.raises((InputError, *SPARK_EXCEPTIONS), match=error):
        read_csv(
            spark, str(tmp_path / "in.csv"), {"a": "string", "b": "string"}
        ).collect()


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text("text,time,measure\n")
    with pytest.raises(InputError, match="amount"):
        read_csv(spark, str(tmp_path / "in.csv"), MIXED_TYPE_COLUMNS)


@pytest.mark.parametrize(
    "second_file, error",
    [("b,a\n2,1\n", "headers .* differ"), ("a,b\n1,2.5\n", "CAST_INVALID_INPUT")],
    ids=["header", "value"],
)
def test_csv_read_fails_on_header_mismatch_or_invalid_cast(
    spark, tmp_path, second_file, error
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises((InputError, *SPARK_EXCEPTIONS), match=error):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_pandas_exports_load_under_source_table_names(spark, sample_shop, tmp_path):
    for table in SOURCE_TABLES:
        export_path = tmp_path / f"{ingestion.EXPORT_NAMES.get(table, table)}.csv"
        pd.read_parquet(f"{sample_shop}/{table}.parquet").to_csv(export_path)
    ingestion.load_csv_exports(spark, str(tmp_path), str(tmp_path))
    loaded_tables = Marketplace(spark, f"{tmp_path}/load_csv_exports")
    assert tuple(loaded_tables) == SOURCE_TABLES
    for table, loaded_df in loaded_tables.items():
        expected_df = Marketplace(spark, sample_shop)[table].replace("", None)
        assert_same_rows(loaded_df.collect(), expected_df.collect())


def test_loaded_exports_match_source_tables(spark, messy_shop, tmp_path):
    tables = Marketplace(spark, messy_shop)
    for name in SOURCE_TABLES:
        export_df = tables[name].select(F.lit(0).alias(""), *reversed(COLUMNS[name]))
        write_csv(export_df, f"{tmp_path}/{name}.csv")
    profile = ingestion.load_csv_exports(spark, str(tmp_path), str(tmp_path)).collect()

    loaded_tables = Marketplace(spark, f"{tmp_path}/load_csv_exports")
    expected = []
    for name in SOURCE_TABLES:
        rows = tables[name].replace("", None).collect()
        assert_same_rows(loaded_tables[name].collect(), rows)
        for column, data_type in COLUMNS[name].items():
            values = [row[column] for row in rows if row[column] is not None]
            char_count = sum(map(len, values)) if data_type == "string" else None
            expected.append(
                (name, column, len(rows), len(values), len(set(values)), char_count)
            )
    assert_same_rows(profile, expected)


def test_missing_column_fails_service_before_writing(spark, tmp_path):
    input_dir = Shop().save(tmp_path / "in")
    pd.DataFrame({"order_id": ["o"]}).to_parquet(f"{input_dir}/order_reviews.parquet")
    with pytest.raises(InputError, match="order_reviews lacks .*review_score"):
        risk.rfm_labels(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", ["top_locations", "order_facts", "null_profile", "unmatched_keys"]
)
def test_missing_column_fails_report(spark, tmp_path, job):
    path = f"{Shop().save(tmp_path)}/products.parquet"
    pq.write_table(pq.read_table(path).drop_columns("product_width_cm"), path)
    with pytest.raises(InputError, match="products lacks .*product_width_cm"):
        JOBS[job](spark, str(tmp_path))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="sellers is missing"):
        Marketplace(spark, str(tmp_path)).require("sellers")


def test_sparse_columns_are_detected_after_deduplication(spark, tmp_path):
    shop = Shop()
    for i in range(5):
        city = "c" if i < 2 else None
        state = "s" if i < 1 else None
        for _ in range(10 if i == 0 else 1):
            shop.add(
                "geolocation",
                geolocation_lat=i,
                geolocation_city=city,
                geolocation_state=state,
            )
    quality.clean_source_tables(spark, shop.save(tmp_path), str(tmp_path))
    cleaned_df = spark.read.parquet(
        f"{tmp_path}/clean_source_tables/geolocation.parquet"
    )
    assert cleaned_df.count() == 5
    assert set(COLUMNS["geolocation"]) - set(cleaned_df.columns) == {
        "geolocation_state"
    }


def test_services_accept_cleaned_tables_without_review_comments(
    spark, sample_shop, tmp_path
):
    columns = quality.clean_source_tables(spark, sample_shop, str(tmp_path)).collect()
    assert {column.column_name for column in columns if not column.kept} == set(
        REVIEW_COMMENTS
    )
    labels_df = risk.rfm_labels(spark, f"{tmp_path}/clean_source_tables")
    assert labels_df.count() == len(run_reference_sql(sample_shop, "rfm_labels"))


def test_output_dir_with_unrelated_content_is_rejected(spark, tmp_path):
    (tmp_path / "rfm_labels" / "labels").mkdir(parents=True)
    with pytest.raises(InputError, match="not results of rfm_labels"):
        JobOutput(spark, str(tmp_path), "rfm_labels")


def test_item_ingestion_is_idempotent(spark, messy_shop, tmp_path):
    for _ in range(2):
        lines = ingestion.ingest_item_exports(
            spark, messy_shop, str(tmp_path)
        ).collect()
    items_df = spark.read.parquet(f"{tmp_path}/ingest_item_exports/items")
    quarantine_df = spark.read.parquet(f"{tmp_path}/ingest_item_exports/quarantine")
    assert {line.status for line in lines} == {
        "ok",
        "bad_header",
        "bad_shape",
        "bad_value",
    }
    assert items_df.count() == sum(line.status == "ok" for line in lines)
    assert quarantine_df.count() == sum(line.status != "ok" for line in lines)
    assert quarantine_df.columns == ["file_name", "line_no", "line_text", "status"]


def test_order_merge_is_idempotent_across_batch_counts(spark, messy_shop, tmp_path):
    initial_rows = ingestion.merge_order_updates(
        spark, messy_shop, str(tmp_path)
    ).collect()
    rerun_df = ingestion.merge_order_updates(
        spark, messy_shop, str(tmp_path), batches=3
    )
    assert_same_rows(rerun_df.collect(), initial_rows)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), {"key": "string", "n": "bigint"}, ["key"], 2
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: create_local_df(
            spark, values.items(), "key string, n bigint"
        )

    def test_upsert_keeps_latest_rows_across_compactions(self, table, rows):
        expected = {}
        assert table.read().collect() == []
        for version in range(5):
            updates = {"always": version, f"only_{version}": version}
            table.upsert(rows(**updates))
            expected |= updates
            assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.read(before=2).collect()) == {
            "always": 1,
            "only_0": 0,
            "only_1": 1,
        }

    def test_replayed_merge_is_idempotent(self, table, rows):
        def sum_by_key(combined_df):
            return combined_df.groupBy("key").agg(F.sum("n").alias("n"))

        for version in (0, 1, 1, 2, 2, 3):
            table.merge(rows(a=1), sum_by_key, version)
        assert table.read().collect() == [("a", 4)]

    def test_failed_write_preserves_existing_rows(self, table, rows):
        table.upsert(rows(a=1))
        failing_df = (
            rows(a=2).repartition(2).withColumn("n", F.raise_error("disk full"))
        )
        with pytest.raises(SPARK_EXCEPTIONS):
            table.upsert(failing_df)
        assert table.read().collect() == [("a", 1)]
        table.upsert(rows(a=3))
        assert table.read().collect() == [("a", 3)]

    def test_small_upserts_do_not_rewrite_large_table(
        self, spark, table, rows, tmp_path
    ):
        table.upsert(
            spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS n")
        )
        for version in range(4):
            table.upsert(rows(a=version))
        assert len(list(tmp_path.glob("0000000000-*"))) == 1
        assert table.read().count() == 20_001
        assert table.matching(rows(a=0, unknown=0)).collect() == [("a", 3)]
