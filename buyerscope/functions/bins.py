"""Numeric binning and label lookup expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Edge = Column | Decimal | float

# Spark's highest-precision type for integer values.
INTEGER_DECIMAL_TYPE = "decimal(38,0)"

_MAX_LONG = 2**63 - 1


def count_edges_below(value: Column, edges: Iterable[Edge]) -> Column:
    """Count the edges strictly below ``value``, giving its 0-based index in right-closed bins.

    Equal values always share a bin. Duplicate edges are counted separately, and nulls propagate.
    """
    return sum(((value > edge).cast("int") for edge in edges), F.lit(0))


def label_at_index(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 0-based index."""
    return F.get(F.lit(list(labels)), index)


def lookup(key: Column, labels: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, key)


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the bin index of a floating-point value; the last bin includes the maximum."""
    if low == high:
        return F.lit(0)
    return F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    ).cast("int")


def exact_equal_width_bin(
    numerator: Column, denominator: Column, low: Fraction, high: Fraction, num_bins: int
) -> Column:
    """Return the exact bin index of an integer ratio, even when it lies on a bin edge.

    ``denominator`` must be positive and fit in a long. The index is computed with one 38-digit
    decimal division. On overflow, it falls back to counting edges, which is slower but still exact.
    """
    if low == high or num_bins == 1:
        return F.lit(0)
    slope = num_bins / (high - low)
    offset = low * slope
    scale = math.lcm(slope.denominator, offset.denominator)
    dividend = F.try_subtract(
        _try_multiply(numerator, slope * scale),
        _try_multiply(denominator, offset * scale),
    )
    bin_index = F.call_function("div", dividend, _try_multiply(denominator, scale))
    fallback_index = _count_edges_at_or_below(
        numerator, denominator, [low + n / slope for n in range(1, num_bins)]
    )
    return F.least(F.coalesce(bin_index, fallback_index), F.lit(num_bins - 1)).cast(
        "int"
    )


def _try_multiply(column: Column, factor: Fraction | int) -> Column:
    """Multiply integers, returning null on overflow beyond 38 digits."""
    return F.try_multiply(
        column.cast(INTEGER_DECIMAL_TYPE),
        F.lit(str(factor)).try_cast(INTEGER_DECIMAL_TYPE),
    )


def _count_edges_at_or_below(
    numerator: Column, denominator: Column, edges: Sequence[Fraction]
) -> Column:
    """Count the edges at or below a ratio, cross-multiplying only long-sized operands.

    Each edge's fractional part is approximated by the nearest fraction whose denominator fits in a
    long. No input ratio lies between the two, so the rounding direction only matters for ties.
    """

    def edge_to_sql(edge: Fraction) -> str:
        integer_part = math.trunc(edge)
        fraction = (edge - integer_part).limit_denominator(_MAX_LONG)
        fields = {
            "whole": integer_part,
            "top": fraction.numerator,
            "bottom": fraction.denominator,
        }
        fields["margin"] = int(integer_part + fraction < edge)
        return f"struct({', '.join(f'CAST({n} AS {INTEGER_DECIMAL_TYPE}) AS {k}' for k, n in fields.items())})"

    def is_at_or_below(edge: Column) -> Column:
        divisor = denominator.cast(INTEGER_DECIMAL_TYPE)
        remainder = F.try_subtract(
            numerator.cast(INTEGER_DECIMAL_TYPE), F.try_multiply(edge.whole, divisor)
        )
        overflow_fallback = F.when(edge.whole > 0, -divisor).otherwise(divisor + 1)
        remainder = F.greatest(
            F.least(F.coalesce(remainder, overflow_fallback), divisor + 1), -divisor - 1
        )
        return remainder * edge.bottom >= edge.top * divisor + edge.margin

    return F.size(
        F.filter(F.expr(f"array({', '.join(map(edge_to_sql, edges))})"), is_at_or_below)
    )
