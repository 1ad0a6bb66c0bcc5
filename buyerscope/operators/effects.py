"""Effect sizes, each of which aggregates a small report to a scalar."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.functions.aggregates import FACT_ROWS


class Effect(NamedTuple):
    """An effect size definition: a description and a SQL aggregate over a report's rows."""

    description: str
    aggregate: str

    def size(self, report: DataFrame) -> float | None:
        """Return the effect size, or None if it is undefined for this report."""
        [(effect_size,)] = report.selectExpr(self.aggregate).collect()
        return effect_size


def correlation(column: str = "correlation") -> Effect:
    """Define an effect that reads the Pearson coefficient from a single-row report."""
    return Effect("Pearson correlation", f"max({column})")


def lift(value: str, predicate: str, weight: str = FACT_ROWS) -> Effect:
    """Define the relative lift in mean ``value`` of rows matching ``predicate`` over the rest."""
    target = _weighted_mean_sql(value, f"IF({predicate}, {weight}, 0)")
    baseline = _weighted_mean_sql(value, f"IF({predicate}, 0, {weight})")
    return Effect(
        f"lift of {value} where {predicate}", f"try_divide({target}, {baseline}) - 1"
    )


def coefficient_of_variation(value: str, weight: str = FACT_ROWS) -> Effect:
    """Define the coefficient of variation of ``value``, weighted so small groups count less."""
    mean = _weighted_mean_sql(value, weight)
    variance = f"greatest({_weighted_mean_sql(f'pow({value}, 2)', weight)} - pow({mean}, 2), 0)"
    return Effect(
        f"coefficient of variation of {value}",
        f"IF(count(*) > 1, try_divide(sqrt({variance}), abs({mean})), NULL)",
    )


def _weighted_mean_sql(value: str, weight: str) -> str:
    return f"try_divide(sum({weight} * double({value})), sum({weight}))"
