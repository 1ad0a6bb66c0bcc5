"""Loyalty groups: second-stage clustering of persons by risk code and first-stage cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.bins import label_at_index
from buyerscope.models.kmeans import Cluster, Points
from buyerscope.operators.distributions import count_persons_by_label
from buyerscope.runtime import materialize

LABELS = ("risk_code", "cluster_id")
ONE_TIME, POTENTIALLY_LOYAL, LOYAL = GROUP_NAMES = (
    "one-time",
    "potentially loyal",
    "loyal",
)


def count_label_pairs(labels_df: DataFrame) -> Points:
    """Aggregate persons into distinct label pairs, each weighted by its person count."""
    return Points(
        materialize(count_persons_by_label(labels_df, *LABELS)), LABELS, "persons"
    )


def with_loyalty_group(labels_df: DataFrame, label_pairs: Points) -> DataFrame:
    """Cluster the output of ``count_label_pairs`` and add each person's group id and name."""
    groups = label_pairs.cluster(len(GROUP_NAMES), tolerance=0)
    assigned_df = Points(labels_df, LABELS).assign(groups, "group_id")
    return assigned_df.withColumn(
        "group_name", label_at_index(F.col("group_id"), group_names(groups))
    )


def group_names(groups: Sequence[Cluster]) -> list[str]:
    """Name groups by mean risk: the highest is one-time and, given several, the lowest is loyal."""
    non_empty_ids = [group_id for group_id, group in enumerate(groups) if group.size]
    ids_by_risk = sorted(non_empty_ids, key=lambda group_id: -groups[group_id].mean[0])
    names = [POTENTIALLY_LOYAL] * len(GROUP_NAMES)
    if ids_by_risk:
        names[ids_by_risk[-1]] = LOYAL
        names[ids_by_risk[0]] = ONE_TIME
    return names
