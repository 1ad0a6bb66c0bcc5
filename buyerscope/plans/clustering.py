"""Customer profiling and k-means clustering jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.functions.aggregates import share
from buyerscope.models import loyalty
from buyerscope.models.encoding import fit_scaling, standardise
from buyerscope.models.kmeans import NUM_CLUSTERS, SWEEP_K_VALUES, Points
from buyerscope.operators.correlation import correlation_matrix
from buyerscope.operators.distributions import count_persons_by_label
from buyerscope.operators.facts import Facts
from buyerscope.operators.profiles import (
    CLIENT_FEATURES,
    CODES,
    EXTENDED_FEATURES,
    INDEPENDENT_FEATURES,
    build_profiles,
)
from buyerscope.operators.rfm import RANKS
from buyerscope.plans.inputs import read_clean_facts
from buyerscope.plans.risk import rfm_labels_uncleaned
from buyerscope.runtime import (
    materialize,
    run_concurrently_by_key,
    run_concurrently,
    materialize_as_parquet,
)
from buyerscope.sources.csv_files import read_csv
from buyerscope.sources.outputs import JobOutput, resolve_output_root
from buyerscope.sources.schemas import PERSON


def cluster_clients(
    facts: Facts, k: int = NUM_CLUSTERS, scale: bool = False
) -> DataFrame:
    """Return each person's eight profile features and assigned ``cluster_id``."""
    features = [*CLIENT_FEATURES, *CODES.values()]
    persons = build_profiles(facts, CLIENT_FEATURES).persons.select(PERSON, *features)
    return _with_cluster(persons, features, k, scale)


def client_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each person's orders, payments, reviews, lifespan, favourite category and city.

    Returns one row per person in the clean facts. Favourites are the most frequent values, and
    those in use are label-encoded from 0 in sorted order. Writes the category and city
    value-to-code mappings, for decoding clusters or encoding new customers.
    """
    facts = read_clean_facts(spark, input_dir)
    persons, codes = build_profiles(facts, CLIENT_FEATURES)
    JobOutput(spark, output_dir, "client_profiles").write_table(
        "codes", codes, ["feature"]
    )
    return persons


def extended_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the 16 candidate features per person for the clustering study.

    The features are the fact row count; the min, max and mean of payment, instalments, price and
    score; the seconds between first and last purchase; and the encoded favourite category and city.
    """
    return build_profiles(
        read_clean_facts(spark, input_dir), EXTENDED_FEATURES
    ).persons.drop(*CODES)


def prune_collinear(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate the 16 candidate features, flagging pairs where the study keeps both.

    Returns one row per ordered feature pair. The correlation is null if either feature is constant.
    """
    features = materialize(extended_profiles(spark, input_dir).drop(PERSON))
    is_a_kept, is_b_kept = (
        F.col(name).isin(*INDEPENDENT_FEATURES) for name in ("feature_a", "feature_b")
    )
    return correlation_matrix(features, features.columns).withColumn(
        "both_kept", is_a_kept & is_b_kept
    )


def kmeans_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
    scale: bool = False,
) -> DataFrame:
    """Cluster persons by profile using k-means, and write the labels as JSON.

    Without ``scale``, the lifespan in seconds dominates all other features.
    """
    facts = read_clean_facts(spark, input_dir)
    labels = cluster_clients(facts, k, scale).select(PERSON, "cluster_id")
    JobOutput(spark, output_dir, "kmeans_segments").write_json("labels", labels)
    return labels


def cluster_profiles(
    spark: SparkSession, input_dir: str, k: int = NUM_CLUSTERS, scale: bool = False
) -> DataFrame:
    """Return the size and mean feature values of each ``kmeans_segments`` cluster."""
    return (
        cluster_clients(read_clean_facts(spark, input_dir), k, scale)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("persons"),
            *(
                F.avg(F.col(name).cast("double")).alias(name)
                for name in CLIENT_FEATURES
            ),
        )
        .withColumn("share", share("persons"))
    )


def kmeans_study_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
    scale: bool = False,
) -> DataFrame:
    """Cluster persons on the six non-collinear features.

    Writes the features, labels and person counts per cluster as CSV.
    """
    facts = read_clean_facts(spark, input_dir)
    labels = _with_cluster(_build_study_features(facts), INDEPENDENT_FEATURES, k, scale)
    output = JobOutput(spark, output_dir, "kmeans_study_labels")
    run_concurrently(
        spark,
        lambda: output.write_csv("labels", labels),
        lambda: output.write_csv(
            "persons_per_cluster", count_persons_by_label(labels, "cluster_id")
        ),
    )
    return labels


def kmeans_sweep(
    spark: SparkSession, input_dir: str, ks: Sequence[int] = SWEEP_K_VALUES
) -> DataFrame:
    """Report inertia and silhouette for each value in ``ks``, to help choose the cluster count.

    Uses the ``kmeans_study_labels`` features. Returns one row per k, with centroids and cluster
    sizes.
    """
    return Points(
        _build_study_features(read_clean_facts(spark, input_dir)), INDEPENDENT_FEATURES
    ).sweep(ks)


def combined_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Group persons by RFM risk and k-means label into one-time, potentially loyal and loyal.

    Reads the files of ``rfm_labels_uncleaned`` and ``kmeans_study_labels`` from their output folder
    ``saved_in``; without one, it runs both first. Writes the groups as CSV, with the persons per
    label pair and per group, and the inertia and silhouette for 2 to 7 groups.
    """
    root = resolve_output_root(spark, output_dir)
    saved_in = saved_in or _run_studies(spark, input_dir, root)
    labels = _read_saved_labels(
        spark, saved_in, {"risk_code": "int"}, {"cluster_id": "int"}
    )
    pairs = loyalty.count_label_pairs(labels)
    output = JobOutput(spark, root, "combined_segments")

    def write_groups() -> DataFrame:
        segments = loyalty.with_loyalty_group(labels, pairs)
        output.write_csv("groups", segments.select(PERSON, "group_id", "group_name"))
        output.write_csv(
            "persons_per_group",
            count_persons_by_label(segments, "group_id", "group_name"),
        )
        return segments

    segments, *_ = run_concurrently(
        spark,
        write_groups,
        lambda: output.write_csv("persons_per_pair", pairs.frame),
        lambda: output.write_csv(
            "sweep", pairs.sweep().select("k", "inertia", "silhouette")
        ),
    )
    return segments


def combined_feature_correlations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Correlate the RFM study's ranks with the clustering study's features, to measure overlap.

    Loads both studies' output as ``combined_segments`` does, and writes the correlation matrix.
    """
    root = resolve_output_root(spark, output_dir)
    risk_columns = dict.fromkeys([*RANKS, "rfm_weighted", "risk_code"], "double")
    cluster_columns = dict.fromkeys([*INDEPENDENT_FEATURES, "cluster_id"], "double")
    saved_in = saved_in or _run_studies(spark, input_dir, root)
    persons = _read_saved_labels(spark, saved_in, risk_columns, cluster_columns)
    matrix = correlation_matrix(persons, [*risk_columns, *cluster_columns])
    return JobOutput(spark, root, "combined_feature_correlations").write_table(
        "matrix", matrix
    )


def _run_studies(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Run the RFM and clustering label jobs concurrently, and return their output directory."""
    run_concurrently(
        spark,
        lambda: rfm_labels_uncleaned(spark, input_dir, output_dir),
        lambda: kmeans_study_labels(spark, input_dir, output_dir),
    )
    return output_dir


def _read_saved_labels(
    spark: SparkSession,
    root: str,
    risk_columns: Mapping[str, str],
    cluster_columns: Mapping[str, str],
) -> DataFrame:
    """Read the given columns from both studies' saved labels and join them on the person key."""
    columns_by_job = {
        "rfm_labels_uncleaned": risk_columns,
        "kmeans_study_labels": cluster_columns,
    }

    def read_labels(job: str) -> DataFrame:
        schema = {PERSON: "string", **columns_by_job[job]}
        return read_csv(spark, f"{root}/{job}/labels", schema, empty_is_null=False)

    risks, clusters = run_concurrently_by_key(
        spark, list(columns_by_job), read_labels
    ).values()
    return materialize_as_parquet(risks.join(clusters, PERSON))


def _build_study_features(facts: Facts) -> DataFrame:
    features = {
        name: spec
        for name, spec in EXTENDED_FEATURES.items()
        if name in INDEPENDENT_FEATURES
    }
    return materialize(
        build_profiles(facts, features).persons.select(PERSON, *INDEPENDENT_FEATURES)
    )


def _with_cluster(
    persons: DataFrame, features: Sequence[str], k: int, scale: bool
) -> DataFrame:
    points = Points(persons, features)
    if scale:
        scaled_names = {feature: f"{feature}_z" for feature in features}
        scaled = standardise(persons, fit_scaling(persons, features), scaled_names)
        points = Points(scaled, list(scaled_names.values()))
    return points.assign(points.cluster(k), "cluster_id").select(
        *persons.columns, "cluster_id"
    )
