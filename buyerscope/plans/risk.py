"""Jobs that compute, refresh, backfill and evaluate activity-based churn-risk labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.operators import estimates, evaluation, rfm
from buyerscope.operators.distributions import count_persons_by_label, summarise
from buyerscope.operators.facts import clean_facts, purchases, uncleaned_facts
from buyerscope.operators.migration import return_rates, risk_migration
from buyerscope.plans.inputs import read_clean_facts, read_uncleaned_facts
from buyerscope.runtime import materialize, run_concurrently
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import FACT_TABLES, ORDER_TABLES, PERSON
from buyerscope.sources.tables import Marketplace

LABEL_COLUMNS = (
    PERSON,
    *rfm.MEASURES,
    *rfm.RANKS,
    "rfm_weighted",
    "churn_risk",
    "risk_code",
)
STORED_LABEL_COLUMNS = {PERSON: "string", "risk_code": "int"}
FIRST_LABELS_AT = datetime(2018, 7, 1)


def rfm_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Sequence[int] = rfm.WEIGHTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rank each person on recency, orders and products bought, and assign a churn-risk band.

    Returns one row per person in the clean facts. Ranks are quartiles from 1 to 4, with recent
    buyers ranked best, and are combined into a score using ``weights``, given in tenths. Recency is
    relative to ``as_of``, which defaults to the latest purchase. ``monetary`` is a fact row count
    here, not an amount. Writes each person's risk code as JSON and the count per band as CSV.
    """
    facts = read_clean_facts(spark, input_dir)
    labels = rfm.compute_activity_risk(facts, weights, as_of).select(*LABEL_COLUMNS)
    output = JobOutput(spark, output_dir, "rfm_labels")
    run_concurrently(
        spark,
        lambda: output.write_json("labels", labels.select(*STORED_LABEL_COLUMNS)),
        lambda: output.write_csv(
            "persons_per_risk", count_persons_by_label(labels, "churn_risk")
        ),
    )
    return labels


def rfm_labels_uncleaned(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all known persons, including those with undelivered, unreviewed or no orders.

    These are the classifiers' training labels. Writes ranks, score and risk code as CSV.
    """
    facts = uncleaned_facts(Marketplace(spark, input_dir).require(*ORDER_TABLES))
    labels = rfm.compute_activity_risk(facts)
    output_df = labels.select(PERSON, *rfm.RANKS, "rfm_weighted", "risk_code")
    JobOutput(spark, output_dir, "rfm_labels_uncleaned").write_csv("labels", output_df)
    return labels.select(
        PERSON, *rfm.MEASURES, *rfm.RANKS, "rfm_code", "rfm_weighted", "risk_code"
    )


def rfm_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for recency, orders and products bought over all known persons.

    Returns one row per measure of ``rfm_labels_uncleaned``, with its mean, standard deviation,
    minimum, maximum and exact quartiles.
    """
    orders = read_uncleaned_facts(spark, input_dir).per_order(*rfm.ACTIVITY_INPUT)
    person_metrics = rfm.with_recency(
        materialize(rfm.compute_activity_metrics(orders)), first_day=0
    )
    return summarise(person_metrics, rfm.MEASURES).withColumnRenamed(
        "observations", "persons"
    )


def approx_rfm_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartile boundaries of recency, fact rows and spend in a single pass.

    Returns one row per ``customer_segments`` measure and quartile. Each boundary is an observed
    value, with a relative rank error of at most 0.0001.
    """
    orders = read_clean_facts(spark, input_dir).per_order(*rfm.VALUE_INPUT)
    return estimates.approx_quartile_edges(rfm.compute_value_metrics(orders))


def refresh_risk_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_labels_at: datetime = FIRST_LABELS_AT,
) -> DataFrame:
    """Upsert the current risk labels and report whether each was inserted, updated or kept.

    An empty table is first seeded with the labels as of ``first_labels_at``. A label can change
    without new orders, since recency and quartiles shift. Only new or changed labels are written.
    """
    facts = read_clean_facts(spark, input_dir)
    path = JobOutput(spark, output_dir, "refresh_risk_labels").path("labels")
    label_table = KeyedTable(spark, path, STORED_LABEL_COLUMNS, [PERSON])
    person_metrics = materialize(
        facts.per_order(*rfm.ACTIVITY_INPUT)
        .groupBy(PERSON)
        .agg(
            F.struct(*rfm.activity_aggregates(before=first_labels_at)).alias(
                "at_first"
            ),
            F.struct(*rfm.activity_aggregates()).alias("by_now"),
        )
    )

    def compute_labels(period: str) -> DataFrame:
        metrics = person_metrics.select(PERSON, f"{period}.*").filter("frequency > 0")
        return rfm.score_activity_metrics(metrics).select(*STORED_LABEL_COLUMNS)

    def read_or_seed_labels() -> DataFrame:
        if label_table.next_version() == 0:
            label_table.upsert(compute_labels("at_first"))
        return label_table.read()

    previous, current = run_concurrently(
        spark, read_or_seed_labels, lambda: compute_labels("by_now")
    )
    label_table.upsert(current.join(previous, list(STORED_LABEL_COLUMNS), "left_anti"))
    change_kind = (
        F.when(F.isnull("previous_code"), "inserted")
        .when(F.col("previous_code") == F.col("risk_code"), "kept")
        .otherwise("updated")
    )
    return (
        label_table.read()
        .join(previous.withColumnRenamed("risk_code", "previous_code"), PERSON, "left")
        .select(PERSON, "previous_code", "risk_code", change_kind.alias("change_kind"))
    )


def monthly_risk_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the labels as of each month end and count the transitions between risk bands.

    Returns one row per month, previous band and band; the previous band of a first-time buyer is
    ``new``. Labels match a point-in-time ``rfm_labels`` run, so later purchases never change them.
    """
    return risk_migration(
        read_clean_facts(spark, input_dir).per_order(*rfm.ACTIVITY_INPUT)
    )


def risk_band_backtest(
    spark: SparkSession, input_dir: str, labelled_at: datetime = FIRST_LABELS_AT
) -> DataFrame:
    """Backtest the risk bands by computing the repurchase rate of each band.

    Labels use only clean purchases made before ``labelled_at``. Any later order counts as a
    repurchase, even if it has not been delivered or reviewed yet.
    """
    tables = Marketplace(spark, input_dir).require(*FACT_TABLES)
    orders = clean_facts(tables).per_order(*rfm.ACTIVITY_INPUT)
    return return_rates(orders, purchases(tables), labelled_at)


def risk_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of activity-based (true) and value-based (predicted) risk.

    Always returns nine rows, one per pair of risk codes, showing how well the RFM methods agree.
    """
    return evaluation.confusion_matrix(
        _compute_method_agreement(spark, input_dir), rfm.RISK_CODES
    )


def risk_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate value-based risk as a prediction of activity-based risk.

    Returns precision, recall and F1 per risk code, plus their ``macro`` and ``weighted`` averages.
    """
    return evaluation.classification_report(_compute_method_agreement(spark, input_dir))


def _compute_method_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    value_labels = rfm.compute_value_risk(read_clean_facts(spark, input_dir))
    value_code = F.col("risk_code").alias("value_code")
    combined_labels = rfm.score_activity_metrics(
        rfm.derive_activity_metrics(value_labels, value_code)
    )
    return evaluation.outcome_counts(
        combined_labels, true="risk_code", predicted="value_code"
    )
