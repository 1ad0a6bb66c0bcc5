"""Test k-means against brute-force calculations and synthetic data with known clusters."""

import numpy as np
import pytest

from buyerscope.frames import create_local_df
from buyerscope.models import kmeans
from buyerscope.models.kmeans import Cluster, Points
from buyerscope.models.loyalty import group_names
from buyerscope.operators.profiles import CLIENT_FEATURES, CODES, INDEPENDENT_FEATURES
from buyerscope.plans import clustering
from tests.support import run_reference_sql, read_report

PERSON = "customer_unique_id"
CLIENT_COORDINATES = [*CLIENT_FEATURES, *CODES.values()]
STUDY_COORDINATES = list(INDEPENDENT_FEATURES)


def squared_distances(points, other_points):
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def assert_converged(points, labels, share=0.99):
    """Assert three non-empty clusters, with at least ``share`` of points nearest their centroid."""
    points, labels = np.asarray(points, float), np.asarray(labels)
    assert set(labels) == {0, 1, 2}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= share


def pairwise_silhouette(points, labels):
    scores = []
    for label, distances in zip(labels, squared_distances(points, points)):
        num_other_members = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_other_members, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if num_other_members else 0)
    return np.mean(scores)


def assert_valid_k_sweep(sweep, points):
    assert [row.k for row in sweep] == [2, 3, 4, 5, 6, 7]
    for row in sweep:
        distances = squared_distances(points, np.array(row.centers))
        labels = distances.argmin(axis=1)
        assert len(row.centers) == min(row.k, len(np.unique(points, axis=0)))
        assert (row.persons, row.sizes) == (len(points), np.bincount(labels).tolist())
        assert row.inertia == pytest.approx(distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(pairwise_silhouette(points, labels))
        centroid_inertia = sum(
            points[labels == n].var(axis=0).sum() * size
            for n, size in enumerate(row.sizes)
        )
        assert centroid_inertia >= 0.99 * row.inertia - 1e-12


def test_kmeans_segments_clusters_profiles_and_writes_labels(
    spark, messy_shop, tmp_path
):
    labels = clustering.kmeans_segments(spark, messy_shop, str(tmp_path))
    profiles = run_reference_sql(messy_shop, "client_profiles").merge(
        labels.toPandas(), "outer"
    )
    assert_converged(profiles[CLIENT_COORDINATES], profiles.cluster_id)
    saved_labels = spark.read.schema(labels.schema).json(
        f"{tmp_path}/kmeans_segments/labels"
    )
    assert sorted(saved_labels.collect()) == sorted(labels.collect())


def test_cluster_profiles_report_feature_means_and_shares(spark, messy_shop):
    labels = clustering.kmeans_segments(spark, messy_shop).toPandas()
    clusters = (
        run_reference_sql(messy_shop, "client_profiles")
        .merge(labels)
        .groupby("cluster_id")
    )
    actual = (
        clustering.cluster_profiles(spark, messy_shop)
        .toPandas()
        .sort_values("cluster_id")
    )
    np.testing.assert_allclose(
        actual[[*CLIENT_FEATURES]], clusters[[*CLIENT_FEATURES]].mean()
    )
    np.testing.assert_allclose(actual.share, clusters.size() / len(labels))


def test_scale_option_clusters_on_unit_variance_features(spark, messy_shop):
    labels = clustering.kmeans_segments(spark, messy_shop, scale=True).toPandas()
    profiles = run_reference_sql(messy_shop, "client_profiles").merge(labels)
    points = profiles[CLIENT_COORDINATES]
    assert_converged(points / points.std(ddof=0), profiles.cluster_id)


def test_study_labels_preserve_feature_values(spark, sample_shop):
    result = (
        clustering.kmeans_study_labels(spark, sample_shop)
        .toPandas()
        .sort_values(PERSON)
    )
    expected = run_reference_sql(sample_shop, "extended_profiles").sort_values(PERSON)
    assert list(result) == [PERSON, *STUDY_COORDINATES, "cluster_id"]
    np.testing.assert_allclose(result[STUDY_COORDINATES], expected[STUDY_COORDINATES])
    assert_converged(result[STUDY_COORDINATES], result.cluster_id)


def test_sweep_matches_pairwise_distances(spark, messy_shop):
    points = run_reference_sql(messy_shop, "extended_profiles")[
        STUDY_COORDINATES
    ].to_numpy(float)
    assert_valid_k_sweep(clustering.kmeans_sweep(spark, messy_shop).collect(), points)


def test_weights_are_equivalent_to_repeated_points(spark):
    rows = [(1, 0, 50), (2, 0, 1), (3, 0, 7), (1, 2, 2), (3, 1, 1)]
    points = Points(
        create_local_df(spark, rows, "x int, y int, n bigint"), ["x", "y"], "n"
    )
    repeated_points = np.array(
        [(x, y) for x, y, weight in rows for _ in range(weight)], float
    )
    assert_valid_k_sweep(points.sweep().collect(), repeated_points)


def test_recovers_synthetic_clusters(spark):
    synthetic_df = spark.range(3_000).selectExpr(
        "int(id % 3) AS planted",
        "100 * planted + randn(1) AS x",
        "-50 * planted + randn(2) AS y",
    )
    points = Points(synthetic_df, ["x", "y"])
    assert points.assign(points.cluster(), "found").where("found != planted").isEmpty()


def test_identical_points_form_one_cluster(spark):
    points = Points(spark.range(0, 100, 1, 7).selectExpr("0.1D AS x"), ["x"])
    clusters = points.cluster()
    assert [cluster.size for cluster in clusters] == [100]
    assert points.silhouette(clusters) is None


@pytest.fixture(scope="module")
def combined(spark, messy_shop, tmp_path_factory):
    """Return the loyalty groups and the output folder shared with the RFM and k-means studies."""
    folder = tmp_path_factory.mktemp("combined")
    return (
        clustering.combined_segments(spark, messy_shop, str(folder)).toPandas(),
        folder,
    )


def test_combined_groups_are_named_by_mean_risk(messy_shop, combined):
    result, folder = combined
    profiles = run_reference_sql(messy_shop, "extended_profiles").merge(result, "outer")
    assert len(
        result.merge(run_reference_sql(messy_shop, "rfm_labels_uncleaned"))
    ) == len(profiles)
    assert_converged(profiles[STUDY_COORDINATES], profiles.cluster_id)
    assert_converged(result[["risk_code", "cluster_id"]], result.group_id, share=1)
    mean_risks = result.groupby(["group_id", "group_name"]).risk_code.mean().nlargest(3)
    assert [name for _, name in mean_risks.index] == [
        "one-time",
        "potentially loyal",
        "loyal",
    ]
    saved_groups = read_report(folder / "combined_segments" / "groups")
    assert len(saved_groups.merge(result)) == len(result)


def test_correlations_of_saved_studies_match_pandas(spark, empty_shop, combined):
    _, folder = combined
    job = clustering.combined_feature_correlations
    matrix = job(spark, empty_shop, saved_in=str(folder)).collect()
    rfm_labels = read_report(folder / "rfm_labels_uncleaned" / "labels")
    cluster_labels = read_report(folder / "kmeans_study_labels" / "labels")
    expected = (
        rfm_labels.merge(cluster_labels).corr(numeric_only=True).stack().to_dict()
    )
    assert {row[:2]: row.correlation for row in matrix} == pytest.approx(expected)


@pytest.mark.parametrize(
    "risks, names", [([2], ["one-time"]), ([1, 3], ["loyal", "one-time"])]
)
def test_fewer_than_three_groups_omit_potentially_loyal(risks, names):
    groups = [Cluster([risk, 0], 1, [risk, 0], 0) for risk in risks]
    assert group_names(groups)[: len(risks)] == names


@pytest.mark.parametrize(
    "job", [clustering.kmeans_segments, clustering.combined_segments]
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []


def test_non_converging_fit_retries_with_same_seed_then_raises(spark, monkeypatch):
    seeds, original_fit = [], kmeans.KMeans.fit

    def spy_fit(estimator, df):
        seeds.append(estimator.getSeed())
        return original_fit(estimator, df)

    monkeypatch.setattr(kmeans.KMeans, "fit", spy_fit)
    monkeypatch.setattr(kmeans, "_MAX_ITERATIONS", 0)
    uniform_df = spark.range(0, 2_000, 1, 2).selectExpr("rand(1) AS x", "rand(2) AS y")
    with pytest.raises(kmeans.ConvergenceError):
        Points(uniform_df, ["x", "y"]).cluster(5, tolerance=0)
    assert len(seeds) > 1 and set(seeds) == {42}
