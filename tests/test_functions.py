"""Test column expressions on edge cases that a naive implementation would get wrong."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.functions.aggregates import pearson, rounded_fact_mean
from buyerscope.functions.bins import count_edges_below, exact_equal_width_bin, lookup
from buyerscope.functions.csv_fields import parse_field, split_fields
from buyerscope.functions.dates import elapsed_days, elapsed_seconds
from buyerscope.sources.schemas import MONEY, TIME


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_local_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_elapsed_time_matches_python_across_dst_transition(spark):
    # In the session time zone, DST starts the next day: clocks jump from 00:00 to 01:00.
    start = datetime(2017, 10, 14, 0, 30)
    epsilon = timedelta(microseconds=1)
    deltas = [
        timedelta(hours=h) + n * epsilon
        for h in (-24, -1, 0, 23, 24, 73)
        for n in (-1, 0)
    ]
    rows = [(start, start + delta) for delta in deltas]
    elapsed = F.struct(elapsed_days("a", "b"), elapsed_seconds("a", "b"))
    assert evaluate(spark, elapsed, f"a {TIME}, b {TIME}", rows) == [
        (delta.days, delta.total_seconds()) for delta in deltas
    ]


def test_bins_are_right_closed_and_preserve_nulls(spark):
    bins = count_edges_below(F.col("x"), [1, 1, Decimal("2.25")])
    assert evaluate(spark, bins, "x int", [(1,), (2,), (3,), (None,)]) == [
        0,
        2,
        3,
        None,
    ]


def test_lookup_returns_null_for_unknown_keys(spark):
    labels = lookup(F.col("x"), {"a": "first"})
    assert evaluate(spark, labels, "x string", [("a",), ("b",), (None,)]) == [
        "first",
        None,
        None,
    ]


def test_equal_width_bins_include_left_edge(spark):
    low, high = Fraction(1, 3), Fraction(997, 7)
    edges = [low + (high - low) * i / 50 for i in range(51)]
    bins = exact_equal_width_bin(F.col("n"), F.col("d"), low, high, 50)
    rows = [edge.as_integer_ratio() for edge in edges]
    assert evaluate(spark, bins, "n bigint, d bigint", rows) == [*range(50), 49]


def test_binning_does_not_overflow_beyond_38_digits(spark):
    low = Fraction(1, 10**18 + 1)
    high = Fraction(10**30 + 1, 10**18 + 3)
    bins = exact_equal_width_bin(F.col("n"), F.lit(1), low, high, 50)
    assert evaluate(spark, bins, "n bigint", [(1,), (51 * 10**10,)]) == [0, 25]


def test_binning_is_exact_near_edges_beyond_38_digits(spark):
    low = Fraction(-(10**29), 10**18 + 1)
    high = Fraction(10**30 + 1, 10**18 + 3)
    width = (high - low) / 50
    rows = [
        ((low + i * width) * denominator // 1 + offset, denominator)
        for i in range(1, 50)
        for denominator in (1, 10**18 + 1, 2**63 - 1)
        for offset in (0, 1)
    ]
    bins = exact_equal_width_bin(
        F.col("n").cast("decimal(38,0)"), F.col("d"), low, high, 50
    )
    actual = evaluate(spark, bins, "n string, d bigint", [(str(n), d) for n, d in rows])
    assert actual == [(Fraction(*row) - low) // width for row in rows]


def test_mean_rounds_half_to_even(spark):
    rows = [
        (Decimal(cents) / 100, count)
        for cents in range(-12, 13)
        for count in (1, 2, 3, 4)
    ]
    df = create_local_df(spark, rows, f"price_sum {MONEY}, fact_rows bigint")
    means = df.groupBy(*df.columns).agg(rounded_fact_mean("price"))
    for total, count, mean in means.collect():
        assert mean == (total / count).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "id", "0.1D AS constant", "-2 * id AS falling"
    )
    [actual] = df.agg(pearson("id", "constant"), pearson("id", "falling")).collect()
    assert actual == (None, pytest.approx(-1))


def test_lines_split_into_untrimmed_fields(spark):
    # Some of these lines are deliberately malformed.
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b,c': ['a"b', "c"],
        'a,"open': None,
        'a,"open""': None,
        '"closed"early,b': None,
        '"' + 'x""' * 20_000 + '",y': ['x"' * 20_000, "y"],
    }
    rows = [(line,) for line in cases]
    assert evaluate(spark, split_fields(F.col("line")), "line string", rows) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "smallint",
            {"0" * 30 + "7": 7, "32767": 32767},
            ["32768", "-1", "+1", "1.0", " 1", "٣"],
        ),
        (
            MONEY,
            {"-0.5": Decimal("-0.5"), "9" * 16: Decimal("9" * 16)},
            ["1" * 17, "1.", ".5", "1.234", "1e3", "12,50", "1\n", "NaN"],
        ),
        (
            TIME,
            {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)},
            [
                "2017-02-29 10:00:00",
                "2017-01-01 24:00:00",
                "2017-01-01 10:00:60",
                "2017-1-1 1:1:1",
            ],
        ),
        ("string", {" ": " ", "nan": "nan"}, ["", "NaN"]),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    rows = [(text,) for text in (*readable, *unreadable)]
    values = evaluate(spark, parse_field(F.col("text"), kind), "text string", rows)
    assert values == [*readable.values(), *[None] * len(unreadable)]
