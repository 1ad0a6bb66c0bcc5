"""MLlib k-means with a convergence check, plus inertia and silhouette metrics."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.runtime import cached, run_concurrently_by_key

log = logging.getLogger(__name__)

SEED = 42
NUM_CLUSTERS = 3
SWEEP_K_VALUES = (2, 3, 4, 5, 6, 7)

_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 8
_CENTROID_SHIFT_EPSILON = 1e-9
_TOLERANCE = 0.01


class ConvergenceError(RuntimeError):
    """K-means did not converge to clusters whose members are nearest to their own mean."""


class Cluster(NamedTuple):
    """A centroid, with the count, mean and sum of squared distances of its assigned points."""

    center: list[float]
    size: int
    mean: list[float]
    inertia: float

    @property
    def slack(self) -> float:
        """The reduction in inertia from moving the centroid to the cluster mean."""
        return self.size * math.dist(self.center, self.mean) ** 2

    @property
    def variance(self) -> float:
        """The mean squared distance of the members from the cluster mean."""
        return max(self.inertia - self.slack, 0) / self.size


@dataclass(frozen=True)
class Points:
    """A DataFrame's feature columns. ``weight`` is a SQL expression counting identical points."""

    frame: DataFrame
    features: Sequence[str]
    weight: str = "1"

    def cluster(
        self, k: int = NUM_CLUSTERS, seed: int = SEED, tolerance: float = _TOLERANCE
    ) -> list[Cluster]:
        """Fit ``k`` clusters, capped at the number of distinct points and sorted by centroid.

        ``tolerance`` is the maximum fraction of points that may be closer to another cluster's mean
        than to their own. If MLlib stops too early or leaves a cluster empty, the fit is retried
        with the same seed, more initialization steps and a tighter stopping threshold. Raises
        ``ConvergenceError`` if every attempt fails.
        """
        with self._in_memory() as points:
            return points._fit(k, seed, tolerance)

    def assign(self, clusters: Sequence[Cluster], output_col: str) -> DataFrame:
        """Add the index of each point's nearest centroid, breaking ties by lowest index."""
        assigned_df = self._locate([cluster.center for cluster in clusters])
        return assigned_df.drop("distances").withColumnRenamed("nearest", output_col)

    def silhouette(self, clusters: Sequence[Cluster]) -> float | None:
        """Return the mean squared-distance silhouette, or None if under two clusters are non-empty.

        The mean squared distance to a cluster's members equals the squared distance to their mean
        plus their variance, so no pairwise distances are needed.
        """
        non_empty = [cluster for cluster in clusters if cluster.size]
        if len(non_empty) < 2:
            return None
        distances = [
            F.expr(self._distance(cluster.mean)) + cluster.variance
            for cluster in non_empty
        ]
        nearest = F.col("nearest")
        size = F.get(F.lit([cluster.size for cluster in non_empty]), nearest)
        # Exclude the point itself from the intra-cluster distance; singleton clusters score 0.
        intra_distance = F.try_divide(
            F.get(F.array(*distances), nearest) * size, size - 1
        )
        inter_distance = F.least(
            *(F.when(nearest != index, dist) for index, dist in enumerate(distances))
        )
        score = F.expr(
            "coalesce(try_divide(to_next - to_own, greatest(to_own, to_next)), 0)"
        )
        weight = F.expr(self.weight)
        [(mean_score,)] = (
            self._locate([cluster.center for cluster in non_empty])
            .withColumns({"to_own": intra_distance, "to_next": inter_distance})
            .agg(F.sum(weight * score) / F.sum(weight))
            .collect()
        )
        return mean_score

    def sweep(
        self, k_values: Sequence[int] = SWEEP_K_VALUES, seed: int = SEED
    ) -> DataFrame:
        """Fit every ``k`` concurrently, and report centroids, sizes, inertia and silhouette."""

        def evaluate_k(points: Points, k: int) -> tuple:
            clusters = points._fit(k, seed, _TOLERANCE)
            sizes = [cluster.size for cluster in clusters]
            centers = [cluster.center for cluster in clusters]
            inertia = math.fsum(cluster.inertia for cluster in clusters)
            return k, sum(sizes), centers, sizes, inertia, points.silhouette(clusters)

        spark = self.frame.sparkSession
        with self._in_memory() as points:
            log.info("sweeping k over points that spread by %s", points._spread)
            results = run_concurrently_by_key(
                spark, k_values, partial(evaluate_k, points)
            )
        return create_local_df(
            spark,
            results.values(),
            "k int, persons bigint, centers array<array<double>>, sizes array<bigint>, "
            "inertia double, silhouette double",
        )

    @contextmanager
    def _in_memory(self) -> Iterator[Points]:
        """Cache the feature columns and MLlib vectors for reuse across iterations and fits."""
        vector = array_to_vector(
            F.expr(_array(f"double({name})" for name in self.features))
        )
        columns = (
            *self.features,
            vector.alias("features"),
            F.expr(self.weight).alias("weight"),
        )
        with cached(self.frame.select(*columns)) as cached_df:
            yield Points(cached_df, self.features, "weight")

    def _fit(self, k: int, seed: int, tolerance: float) -> list[Cluster]:
        if self._spread is None:
            return []
        for attempt in range(_MAX_ATTEMPTS):
            relative_tol = max(
                0 if attempt else tolerance / (2 * k), _CENTROID_SHIFT_EPSILON
            )
            model = KMeans(
                k=k,
                seed=seed,
                initSteps=2 + k * attempt,
                tol=relative_tol * self._spread,
                maxIter=_MAX_ITERATIONS,
                weightCol="weight",
                # The block solver fails when there are fewer than k distinct points.
                solver="row",
            ).fit(self.frame)
            clusters = self._describe(
                sorted(center.tolist() for center in model.clusterCenters())
            )
            if self._is_settled(clusters, k, tolerance):
                return clusters
        raise ConvergenceError(
            f"k-means with k={k} has not settled after {_MAX_ATTEMPTS} attempts"
        )

    @cached_property
    def _spread(self) -> float | None:
        """The RMS distance of the points from their overall mean, or None if there are no points."""
        variance = " + ".join(f"var_pop({name})" for name in self.features)
        [(rms_distance,)] = self.frame.selectExpr(f"sqrt({variance})").collect()
        return rms_distance

    def _distance(self, point: Sequence[float]) -> str:
        """Build the squared distance to ``point`` as plain SQL arithmetic, to allow codegen."""
        diffs = (
            f"(double({name}) - {value}D)" for name, value in zip(self.features, point)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    def _locate(self, centers: Sequence[Sequence[float]]) -> DataFrame:
        """Add the squared ``distances`` to all centroids, and the index of the ``nearest``."""
        distances = _array([*map(self._distance, centers)] or ["0D"])
        return self.frame.selectExpr("*", f"{distances} AS distances").selectExpr(
            "*", "int(array_position(distances, array_min(distances))) - 1 AS nearest"
        )

    def _describe(self, centers: Sequence[list[float]]) -> list[Cluster]:
        size = f"sum({self.weight})"
        mean = _array(
            f"sum({self.weight} * double({name})) / {size}" for name in self.features
        )
        agg_exprs = (size, mean, f"sum({self.weight} * array_min(distances))")
        rows = (
            self._locate(centers)
            .groupBy("nearest")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        stats_by_cluster = {index: stats for index, *stats in rows}
        return [
            Cluster(center, *stats_by_cluster.get(index, (0, center, 0.0)))
            for index, center in enumerate(centers)
        ]

    def _is_settled(
        self, clusters: Sequence[Cluster], k: int, tolerance: float
    ) -> bool:
        """Check convergence: no avoidable empty clusters, and misassignment within ``tolerance``."""
        non_empty = [cluster for cluster in clusters if cluster.size]
        distinct_points_df = self.frame.select(*self.features).distinct()
        if len(non_empty) < k and len(non_empty) < distinct_points_df.count():
            return False
        distances_to_means = _array(
            self._distance(cluster.mean) for cluster in non_empty
        )
        is_misassigned = (
            f"int({distances_to_means}[nearest] > array_min({distances_to_means}))"
        )
        assigned_df = self._locate([cluster.center for cluster in non_empty])
        [(misassigned_count,)] = assigned_df.selectExpr(
            f"sum({self.weight} * {is_misassigned})"
        ).collect()
        return misassigned_count <= tolerance * sum(
            cluster.size for cluster in non_empty
        )


def _array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
