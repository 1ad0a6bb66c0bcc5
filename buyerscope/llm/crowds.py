"""Find near-duplicate edges that nearest-neighbour search misses in dense LSH forest regions.

Dense regions arise from many variants of one text, or from short texts that share a passage.
All-pairs comparison is infeasible, and skipping pairs could miss an edge. Three exact pruning
rules avoid both problems:

* A shingle exclusive to one document in the dense regions is never in an intersection. A document
  with too many exclusive shingles cannot match even the best candidate under its root.
* The *hub*, the document with the most slack for unshared shingles, is the most likely match for
  all the others. Roots of different trees that have the same hub form one *cluster*.
* Pairs within one component need no edge. Only *probes* (``is_stray``), the members outside the
  hub's component, are compared against their cluster, in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from buyerscope.llm.joins import prefilter_by_keys, with_group_aggregates
from buyerscope.llm.shingles import JaccardSimilarity
from buyerscope.llm.workers import map_values
from buyerscope.runtime import materialize_as_parquet

# Tile size grows with the square root of the cluster size, so small clusters still span several
# tasks while members of very large ones are replicated as little as task memory allows.
MAX_TILE_ROWS = 1024
_MAX_TILE_SHINGLES = 1 << 20
_MIN_TILE_ROWS = 48
_CELLS_PER_STEP = 1 << 22
_BRIDGE_SCHEMA = pa.schema(
    dict.fromkeys(["id", "other", "component", "other_component"], pa.int64())
)


def find_candidate_members(
    root_members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter (``root``, ``id``) rows to match candidates and materialize ``hub``, ``id`` and ``size``.

    ``texts`` must contain each member's text exactly once; extra texts only loosen the bounds.
    """
    size = F.col("size")
    exclusive_count = F.col("private")
    members = root_members.join(_count_exclusive_shingles(texts, similarity), "id")
    with_hub = with_group_aggregates(
        materialize_as_parquet(
            members.withColumn("slack", similarity.slack(size, exclusive_count))
        ),
        "root",
        F.max(F.struct("slack", "id")).alias("hub"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
        spread_by="id",
        having=F.col("members") > 1,
    )
    candidates = with_hub.where("slack + hub.slack >= 0").where(
        similarity.is_reached(size - exclusive_count, size + F.col("smallest"))
    )
    return materialize_as_parquet(candidates.select("hub", "id", "size").distinct())


def find_bridges(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    max_tile_rows: int = MAX_TILE_ROWS,
) -> DataFrame:
    """Return enough edges to connect all components that have a matching pair within a cluster.

    Each tile counts the shingle hashes shared between a block of probes and a block of members,
    and emits only a spanning forest of the matches. A cluster without probes has no tiles.
    """
    labelled_members = members.join(components, "id", "left").select(
        F.col("hub.id").alias("hub"),
        "id",
        "size",
        F.coalesce("component", "id").alias("component"),
    )
    mixed_clusters = materialize_as_parquet(
        with_group_aggregates(
            labelled_members,
            "hub",
            F.max_by("component", F.col("id") == F.col("hub")).alias("main"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
            spread_by="id",
            having=F.col("is_mixed"),
        ).selectExpr("hub", "id", "size", "component", "component != main AS is_stray")
    )
    tile_size = F.least(_MIN_TILE_ROWS + F.sqrt(F.count("*")), F.lit(max_tile_rows))

    def count_blocks(condition: Column) -> Column:
        shingle_count = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / tile_size, shingle_count / _MAX_TILE_SHINGLES
            )
        )

    grid_shape = count_blocks(F.col("is_stray")).alias("rows"), count_blocks(
        F.lit(True)
    ).alias("columns")
    doc_hashes = prefilter_by_keys(texts, mixed_clusters.select("id")).select(
        "id", _shingle_hashes(similarity)
    )
    return (
        with_group_aggregates(mixed_clusters, "hub", *grid_shape, spread_by="id")
        .join(doc_hashes, "id")
        .select("hub", F.inline(_assign_tiles()), "id", "component", "hashes")
        .groupBy("hub", "row", "column")
        .applyInArrow(
            lambda tile: _find_tile_bridges(tile, similarity),
            from_arrow_schema(_BRIDGE_SCHEMA),
        )
        .dropDuplicates(["component", "other_component"])
    )


def _shingle_hashes(similarity: JaccardSimilarity) -> Column:
    hashes = map_values(
        "text", lambda text: similarity.hashes(text).view(np.int64), "array<long>"
    )
    return hashes.alias("hashes")


def _count_exclusive_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each text's ``id``, shingle count (``size``) and exclusive count (``private``)."""
    doc_columns = ["id", "variant", "size"]
    shingles = texts.select(
        "id", F.xxhash64("text").alias("variant"), _shingle_hashes(similarity)
    ).select(
        "id",
        "variant",
        F.size("hashes").cast("long").alias("size"),
        # Append a unique sentinel so that texts with no exclusive shingles stay in the result.
        F.explode(F.array_append("hashes", F.xxhash64("id", "variant"))).alias(
            "shingle"
        ),
    )
    return (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(column).alias(column) for column in doc_columns),
        )
        .where("holders = 1")
        .groupBy(*doc_columns)
        .agg((F.count("*") - 1).alias("private"))
        .drop("variant")
    )


def _assign_tiles() -> Column:
    """Assign each member to every tile in its column, and each probe also to every tile in its row."""

    def hash_to_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("id"), count_column)

    def list_blocks(count_column: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1)

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("is_probe")
        )

    member_tiles = F.transform(
        list_blocks("rows"), lambda row: make_tile(row, hash_to_block("columns"), False)
    )
    probe_tiles = F.transform(
        list_blocks("columns"),
        lambda column: make_tile(hash_to_block("rows"), column, True),
    )
    return F.when(F.col("is_stray"), F.concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )


def _find_tile_bridges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    ids, components, is_probe = (
        tile[name].to_numpy() for name in ("id", "component", "is_probe")
    )
    shingle_sets = tile["hashes"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    members = np.flatnonzero(~is_probe)
    labels, bridges = components.copy(), []
    for probe, shared_counts in zip(
        np.flatnonzero(is_probe), _count_shared_shingles(shingle_sets, ids, is_probe)
    ):
        is_match = similarity.is_reached(shared_counts, sizes[probe] + sizes[members])
        neighbours = members[is_match & (labels[members] != labels[probe])]
        for neighbour in neighbours[
            np.unique(labels[neighbours], return_index=True)[1]
        ]:
            labels[labels == labels[neighbour]] = labels[probe]
            bridges.append((probe, neighbour))
    endpoints = np.array(bridges, int).reshape(-1, 2).T
    return pa.table([*ids[endpoints], *components[endpoints]], schema=_BRIDGE_SCHEMA)


def _count_shared_shingles(
    shingle_sets: pa.ListArray, ids: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each probe-member pair by multiplying incidence matrices."""
    rows = shingle_sets.value_parent_indices().to_numpy()
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    # Only shingles that occur in a probe and at least one other document need a matrix column.
    representative_ids = np.zeros(shingles.max() + 1, np.int64)
    representative_ids[shingles] = ids[rows]
    is_shared = np.bincount(shingles, representative_ids[shingles] != ids[rows]) > 0
    is_relevant = is_shared & (np.bincount(shingles, is_probe[rows]) > 0)
    rows = rows[is_relevant[shingles]]
    columns = (is_relevant.cumsum() - 1)[shingles[is_relevant[shingles]]]

    shared_counts = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    num_columns = is_relevant.sum()
    chunk_size = max(_CELLS_PER_STEP // len(shingle_sets), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        shared_counts += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)
    return shared_counts
