"""Repeat-purchase forecasting, trained on historical purchase behaviour.

The churn classifiers learn the rule-based risk bands. Here the label is an observed outcome:
whether a person purchased within the horizon after a *snapshot*. There are three snapshots, one
horizon apart and ending at the latest purchase. The first is used for training, the second for
out-of-time validation, and the third for the forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.dates import elapsed_days, timestamp_ntz_literal
from buyerscope.operators.facts import Facts
from buyerscope.operators.measures import filled, total
from buyerscope.operators.ranking import RangePartitionedTable
from buyerscope.runtime import materialize
from buyerscope.sources.schemas import PERSON, PURCHASED

# How many horizons before the latest purchase each snapshot is taken.
SNAPSHOTS = (2, 1, 0)

PREDICTORS = ("log_recency", "log_tenure", "log_orders", "log_payment")
PROBABILITY = "return_probability"


def build_snapshots(facts: Facts, horizon_days: int) -> DataFrame:
    """Compute ``PREDICTORS`` and the ``returned`` label for each person known as of each snapshot.

    ``facts`` should be uncleaned, as an order counts long before it is delivered and reviewed.
    """
    payments_df = facts.per_order(total("payment_value"), filled("payment_value"))
    payment = F.try_divide(
        F.col("payment_value_sum").cast("double"), "payment_value_count"
    )
    orders_df = materialize(
        payments_df.filter(F.col(PURCHASED).isNotNull()).select(
            PERSON, PURCHASED, payment.alias("payment")
        )
    )
    [(latest_purchase,)] = orders_df.agg(F.max(PURCHASED)).collect()
    # An order's age at a snapshot is negative if it was placed afterwards.
    age = elapsed_days(PURCHASED, "latest") - F.col("snapshot") * horizon_days

    def as_of_snapshot(column: str) -> Column:
        return F.when(F.col("age") >= 0, F.col(column))

    return (
        orders_df.withColumn("latest", timestamp_ntz_literal(latest_purchase))
        .withColumn("snapshot", F.explode(F.lit(list(SNAPSHOTS))))
        .withColumn("age", age)
        .groupBy("snapshot", PERSON)
        .agg(
            F.log1p(F.min(as_of_snapshot("age"))).alias("log_recency"),
            F.log1p(F.max(as_of_snapshot("age"))).alias("log_tenure"),
            F.log1p(F.count(as_of_snapshot("age"))).alias("log_orders"),
            F.log1p(F.greatest(F.avg(as_of_snapshot("payment")), F.lit(0))).alias(
                "log_payment"
            ),
            F.max(F.col("age").between(-horizon_days, -1).cast("int")).alias(
                "returned"
            ),
        )
        .filter("log_recency IS NOT NULL")
    )


def fit_forecast(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on one materialized snapshot, or return None if it is empty."""
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
        LogisticRegression(
            labelCol="returned", family="binomial", regParam=1e-4, maxIter=50
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(model: PipelineModel | None, snapshots_df: DataFrame) -> DataFrame:
    """Add the probability of a purchase within the horizon, or null if there is no model."""
    if model is None:
        return snapshots_df.withColumn(PROBABILITY, F.lit(None).cast("double"))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(snapshots_df).select(
        *snapshots_df.columns, probability.alias(PROBABILITY)
    )


def evaluate_forecast(scored_df: DataFrame) -> DataFrame:
    """Evaluate one snapshot's predictions against actual outcomes, returning one row of metrics.

    ``area_under_roc`` is the probability that a returning person scores higher than a churned one.
    """
    counts_df = scored_df.groupBy(PROBABILITY).agg(
        F.sum("returned").alias("returned"),
        F.count_if(F.col("returned") == 0).alias("lost"),
        F.sum(PROBABILITY).alias("expected"),
    )
    sorted_counts = RangePartitionedTable(counts_df, [PROBABILITY], ["lost"])
    cumulative_df = sorted_counts.with_running_totals(
        sorted_counts.rows, {"lost_so_far": "lost"}
    )
    concordant_pairs = F.sum(
        F.col("returned") * (F.col("lost_so_far") - F.col("lost") / 2)
    )
    total_pairs = F.sum("returned").cast("double") * F.sum("lost")
    return cumulative_df.agg(
        F.sum(F.col("returned") + F.col("lost")).alias("persons"),
        F.sum("returned").alias("returned"),
        F.sum("expected").alias("expected"),
        F.try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )
