"""Connected components by local contraction and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import union_all
from buyerscope.llm.joins import salt, salted_join
from buyerscope.llm.workers import bounded_slices, map_partitions
from buyerscope.runtime import materialize_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node ``id`` with its ``component``, the smallest id reachable from it.

    ``input_edges`` has two columns of non-null integer ids. Each component's smallest id is omitted.

    Each iteration redirects every edge to its target's smallest parent. While any node has multiple
    parents, edges are also contracted within each partition. Iterations are materialized, and their
    number is logarithmic in the longest path. Each task emits at most one parent per node and child
    rows are salted, so a giant component is never shuffled onto a single key.
    """
    edges = _contract_edges(input_edges.toDF("id", "parent"))
    while True:
        unconverged_nodes = _find_unconverged_nodes(edges)
        [(has_multiple_parents,)] = unconverged_nodes.selectExpr(
            "bool_or(low < high)"
        ).collect()
        if has_multiple_parents is None:
            return edges.groupBy("id").agg(F.min("parent").alias("component"))
        grandparents = unconverged_nodes.selectExpr(
            "id AS parent", "explode(salts) AS salt", "low"
        )
        next_edges = (
            edges.withColumn("salt", salt("id"))
            .join(grandparents, ["parent", "salt"], "left")
            .select("id", F.coalesce("low", "parent").alias("parent"))
        )
        edges = (
            _contract_edges(next_edges.repartition("id"))
            if has_multiple_parents
            else materialize_as_parquet(next_edges)
        )


def merge_components(components: DataFrame, bridges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with new edges between its components."""
    component_mapping = connected_components(bridges)
    remapped = salted_join(
        components,
        component_mapping.toDF("component", "into"),
        "component",
        "left",
        spread_by="id",
    )
    return component_mapping.union(
        remapped.select("id", F.coalesce("into", "component"))
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with multiple distinct parents, or with both a parent and children."""
    parent_salts = edges.select(F.col("parent").alias("id"), salt("id").alias("salt"))
    node_stats = (
        union_all([edges, parent_salts])
        .groupBy("id")
        .agg(
            F.min("parent").alias("low"),
            F.max("parent").alias("high"),
            F.collect_set("salt").alias("salts"),
        )
    )
    return materialize_as_parquet(
        node_stats.filter("low < high OR low = high AND size(salts) > 0")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        map_partitions(edges, _contract_partition, "id long, parent long")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each component within a partition to a star rooted at its smallest node."""
    edge_arrays = [
        np.array([batch["id"], batch["parent"]], np.int64) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[root]
    star_edges = pa.record_batch(
        {"id": nodes[is_child], "parent": nodes[root[is_child]]}
    )
    yield from bounded_slices(star_edges)
