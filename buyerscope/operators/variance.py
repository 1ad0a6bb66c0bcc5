"""One-way analysis of variance (ANOVA), to test whether group means differ significantly."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class AnovaResult(NamedTuple):
    """Between-group share of variance (eta squared) and F statistic, each ``None`` if undefined."""

    observations: int
    group_count: int
    eta_squared: float | None
    f_statistic: float | None

    def is_significant(self, alpha: float) -> bool | None:
        """Return whether the p-value is below ``alpha``, or ``None`` if F is undefined."""
        if self.f_statistic is None:
            return None
        dof_between = self.group_count - 1
        dof_within = self.observations - self.group_count
        return f_survival_function(self.f_statistic, dof_between, dof_within) < alpha


def compute_anova(df: DataFrame, group_column: str, value_column: str) -> AnovaResult:
    """Run a single-pass ANOVA of a non-null ``value_column``, grouped by a label such as state."""
    size = F.col("size")
    mean = F.col("mean")
    global_window = Window.partitionBy()
    grand_mean = F.sum(size * mean).over(global_window) / F.sum(size).over(
        global_window
    )
    [(count, group_count, ss_between, ss_within, has_variance, has_within_variance)] = (
        df.groupBy(group_column)
        .agg(
            F.count("*").alias("size"),
            F.avg(value_column).alias("mean"),
            F.var_pop(value_column).alias("variance"),
            F.min(value_column).alias("low"),
            F.max(value_column).alias("high"),
        )
        .withColumn("grand_mean", grand_mean)
        .agg(
            F.sum(size),
            F.count("*"),
            F.sum(size * (mean - F.col("grand_mean")) ** 2),
            F.sum(size * F.col("variance")),
            F.min("low") < F.max("high"),
            F.bool_or(F.col("low") < F.col("high")),
        )
        .collect()
    )
    is_testable = group_count > 1 and has_within_variance
    return AnovaResult(
        count or 0,
        group_count,
        ss_between / (ss_between + ss_within) if has_variance else None,
        (
            ss_between * (count - group_count) / (ss_within * (group_count - 1))
            if is_testable
            else None
        ),
    )


def f_survival_function(statistic: float, dof_between: int, dof_within: int) -> float:
    """Return ``P(F > statistic)`` for an F distribution with the given degrees of freedom."""
    if statistic <= 0:
        return 1.0
    a = dof_between / 2
    b = dof_within / 2
    odds = dof_between * statistic / dof_within
    if odds < (a + 1) / (b + 1):
        return 1 - _incomplete_beta(odds, a, b)
    return _incomplete_beta(1 / odds, b, a)


def _incomplete_beta(odds: float, a: float, b: float) -> float:
    """Evaluate I(x; a, b) at ``x = odds / (1 + odds)`` by its continued fraction (DLMF 8.17.22)."""
    x, fraction = odds / (1 + odds), 1.0
    for m in reversed(range(200 + math.isqrt(int(a + b)))):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - log_beta) / (
        a * fraction
    )
