"""Tests for exact document-level and line-level deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from buyerscope.llm import joins
from buyerscope.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from buyerscope.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, get_final_plan

LINE = "Exactly twenty chars"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, many_partitions):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (4, 2), (16, 1)])
def test_duplicate_groups_are_independent_of_fan_in(spark, fan_in, rounds):
    texts = ["hot" if n % 3 == 0 else f"text {n % 70}" for n in range(200)]
    docs = make_documents_df(spark, enumerate(texts)).repartition(11)
    result_df = find_exact_duplicates(docs, fan_in=fan_in).drop("sha256")
    sizes, first_id = Counter(texts), texts.index
    expected = [
        (n, first_id(text), sizes[text], n == first_id(text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result_df.collect(), expected)
    plan = get_final_plan(result_df)
    assert plan.count("REPARTITION_BY_COL") == rounds and "Python" not in plan


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_documents_df(
        spark, enumerate(["ab", "cd", "ab", "ef", "cd"])
    ).repartition(4)
    actual = find_exact_duplicates(
        docs, keep="largest", fan_in=2, digest=F.length
    ).collect()
    assert {row.doc_id: row.keep_id for row in actual} == {0: 2, 1: 4, 2: 2, 3: 3, 4: 4}


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark, either_join):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = make_documents_df(spark, [*rows, (3, None), (4, ""), (5, "A")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "a"), (2, "b"), (None, "c"), (3, None), (5, "A")]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_lines_are_counted_by_document_and_reassembled_in_order(spark, either_join):
    short_line = LINE[1:]
    rare_line = "a line that only two documents hold"
    rows = [
        (1, f"{LINE}\n{LINE}\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, f"x\n \t{LINE.upper()}\r\n\n{short_line}\n{rare_line}\n"),
        (2, f"x\n \t{LINE.upper()}\r\n\n{short_line}\n{rare_line}\n"),
        (3, LINE),
        (3, f"{short_line}\n{LINE}"),
        (None, f"{LINE}\n{rare_line}"),
        (4, None),
    ]
    result_df = drop_repeated_lines(make_documents_df(spark, rows))
    second_doc = (2, f"x\n\n{short_line}\n{rare_line}\n", 6, 1)
    expected = [
        (*rows[0], 5, 0),
        second_doc,
        second_doc,
        (3, "", 1, 1),
        (3, short_line, 2, 1),
    ]
    assert_same_rows(
        result_df.collect(), [*expected, (None, rare_line, 2, 1), (4, "", 1, 0)]
    )
    assert "Python" not in get_final_plan(result_df)


def test_hot_key_is_spread_across_partitions(spark, many_partitions):
    df = spark.range(9000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id)"))
    agg_df = joins.with_group_aggregates(
        df, "key", F.count("*").alias("size"), spread_by="id"
    )
    joined_df = joins.salted_join(df, df.groupBy("key").count(), "key", spread_by="id")
    for result_df in (agg_df, joined_df):
        tagged_df = result_df.toDF("key", "id", "size").withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = Counter(
            row.task for row in tagged_df.collect() if row.size == 3000
        )
        assert partition_counts.total() == 3000 and max(partition_counts.values()) < 600
