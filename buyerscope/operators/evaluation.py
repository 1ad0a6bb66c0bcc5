"""Confusion matrices and classification metrics.

All results derive from a single aggregation with one row per (true, predicted) class pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df


def outcome_counts(
    predictions: DataFrame, true: str, predicted: str, *by: str
) -> DataFrame:
    """Count persons per observed (``by``, ``true_code``, ``predicted_code``) combination."""
    code_cols = F.col(true).alias("true_code"), F.col(predicted).alias("predicted_code")
    return predictions.groupBy(*by, *code_cols).agg(F.count("*").alias("persons"))


def confusion_matrix(counts: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Zero-fill the class pairs missing from ``outcome_counts`` and add row and column totals."""
    zero_counts = create_local_df(
        counts.sparkSession,
        ((true, predicted, 0) for true in classes for predicted in classes),
        "true_code int, predicted_code int, persons bigint",
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("true_code", "predicted_code")
        .agg(F.sum("persons").alias("persons"))
        .selectExpr(
            "*",
            "sum(persons) OVER (PARTITION BY true_code) AS true_total",
            "sum(persons) OVER (PARTITION BY predicted_code) AS predicted_total",
        )
    )


def confusion_rows(counts: DataFrame, classes: Sequence[int], *by: str) -> DataFrame:
    """Pivot ``outcome_counts`` to one column per predicted class and add each group's accuracy."""
    predicted_counts = (
        F.expr(f"sum(IF(predicted_code = {code}, persons, 0)) AS predicted_{code}")
        for code in classes
    )
    window = Window.partitionBy(*by)
    return (
        counts.groupBy(*by, "true_code")
        .agg(
            F.sum("persons").alias("support"),
            *predicted_counts,
            F.expr("sum(IF(predicted_code = true_code, persons, 0)) AS hits"),
        )
        .withColumn(
            "accuracy", F.sum("hits").over(window) / F.sum("support").over(window)
        )
        .drop("hits")
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1, plus overall accuracy."""
    class_counts = (
        counts.selectExpr(
            "stack(2, true_code, persons, 0L, predicted_code, 0L, persons) "
            "AS (code, real, claimed)",
            "true_code = predicted_code AS is_hit",
        )
        .groupBy("code")
        .agg(
            F.expr("sum(real) AS support"),
            F.expr("sum(claimed) AS claims"),
            F.expr("sum(IF(is_hit, real, 0)) AS hits"),
        )
        .withColumn("accuracy", F.expr("sum(hits) OVER () / sum(support) OVER ()"))
    )
    score_exprs = {
        "precision_score": "try_divide(hits, claims)",
        "recall_score": "try_divide(hits, support)",
        "f1_score": "try_divide(2 * hits, support + claims)",
    }
    # Each class contributes to its own row, the macro average and the support-weighted average.
    stack_expr = "stack(3, string(code), 1L, 'macro', 1L, 'weighted', support) AS (label, weight)"
    mean_exprs = (
        F.expr(f"sum(weight * coalesce({score}, 0)) / sum(weight) AS {name}")
        for name, score in score_exprs.items()
    )
    return (
        class_counts.selectExpr("*", stack_expr)
        .groupBy("label")
        .agg(
            F.sum("support").alias("support"),
            *mean_exprs,
            F.max("accuracy").alias("accuracy"),
        )
    )
