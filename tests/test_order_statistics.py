"""Test exact quantiles, running totals and label encodings against plain Python equivalents."""

import math
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.operators.profiles import build_label_encodings
from buyerscope.operators.quantiles import QUARTILES, exact_quantiles
from buyerscope.operators.ranking import RangePartitionedTable
from buyerscope.session import temporary_settings
from tests.shops import EDGE_CASE_TEXTS

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

cents = st.one_of(
    st.integers(-3, 3),
    st.integers(-(10**7), 10**7),
    st.integers(10**26, 10**26 + 9),
    st.integers(-(10**27), 10**27),
)


def interpolate(values, probability):
    position = Fraction(probability) * (len(values) - 1)
    lower, upper = (
        Fraction(sorted(values)[fn(position)]) for fn in (math.floor, math.ceil)
    )
    return lower + (upper - lower) * (position % 1)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(cents, st.integers(1, 4)), min_size=1, max_size=40))
def test_weighted_quantiles_are_exact(spark, pairs):
    rows = [(Decimal(amount).scaleb(-2), weight) for amount, weight in pairs]
    df = create_local_df(spark, [*rows, (None, 9)], "amount decimal(28,2), copies int")
    values = [amount for amount, weight in rows for _ in range(weight)]
    probabilities = (0, *QUARTILES, 1)
    actual = exact_quantiles(df, ["amount"], probabilities, "copies")["amount"]
    assert [Fraction(edge) for edge in actual] == [
        interpolate(values, p) for p in probabilities
    ]


def test_quantiles_handle_dense_values_and_all_null_column(spark):
    df = spark.range(200_000).selectExpr(
        "1000000000000 + id AS close", "bigint(NULL) AS unknown"
    )
    assert exact_quantiles(df, ["close", "unknown"]) == {
        "close": [10**12 + 199_999 * p for p in QUARTILES],
        "unknown": [],
    }


def test_running_totals_split_skewed_value_across_partitions(spark):
    df = spark.range(9_000).selectExpr(
        "id", "IF(id < 6000, 7, pmod(hash(id), 50) - 10) AS amount"
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        table = RangePartitionedTable(df, [F.desc("amount"), "id"], ["amount"])
        totals_df = table.with_running_totals(table.rows, {"running": "amount"})
        actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    actual.sort(key=lambda row: (-row.amount, row.id))
    assert [row.running for row in actual] == list(
        accumulate(row.amount for row in actual)
    )
    assert table.total("amount") == actual[-1].running
    assert len({row.task for row in actual if row.amount == 7}) >= 5


def test_label_encodings_are_consecutive_in_code_point_order(spark):
    rows = [(text, text[:1]) for text in EDGE_CASE_TEXTS] * 2
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        codes = build_label_encodings(
            create_local_df(spark, rows, "a string, b string"), ["a", "b"]
        ).collect()
    assert sorted(codes) == [
        (feature, value, code)
        for feature, values in zip("ab", zip(*rows))
        for code, value in enumerate(sorted(set(values)))
    ]
