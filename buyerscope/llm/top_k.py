"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Candidates and queries are each hash-partitioned into blocks of bounded size. Each task searches one
candidate block for one query block, and the per-block top-k results are merged per query.

Each block has one list per dimension, sorted by magnitude because query weights can be negative.
The lists are only scanned sequentially. A candidate's unseen value in a list is no larger in
magnitude than that list's next entry, which gives lower and upper bounds on its score. A query
terminates early once no candidate outside the current top k has an upper bound that reaches the
k-th best lower bound. Exact scores are then computed for the top k only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.runtime import add_package_to_worker_path

# Inner products cannot overflow a long if every vector's squared norm is below this limit.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_MAX_EXACT_DOUBLE_INT = 2.0**53
_MIN_BLOCK_ROWS = 256
_BOUNDS_PER_STEP = 1 << 20
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm large
    enough for its inner products to overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm_bound < _MAX_SQUARED_NORM,
        F.transform(scaled, lambda x: F.floor(x)),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top k as ``query_id``, one-based ``rank``, candidate id and ``score``.

    Both inputs must have integer ids and integer vectors, as produced by ``quantize``. Ties are
    broken by ascending id, and a query with fewer than k candidates returns them all. Shorter
    vectors are zero-padded. Rows with a null id or vector are skipped; matches are deduplicated by
    id, keeping the highest score. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    add_package_to_worker_path(spark)
    n_query_blocks = math.ceil(max(queries.count(), 1) / block_rows)
    n_candidates = max(candidates.count(), 1)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_candidate_blocks = max(
        math.ceil(n_candidates / block_rows),
        min(n_partitions, n_candidates // _MIN_BLOCK_ROWS),
    )

    def group_by_block_pair(
        df: DataFrame,
        partition_spec: tuple[str, int],
        replication_spec: tuple[str, int],
    ):
        valid_df = df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        ).dropna()
        return valid_df.select(
            "*",
            F.pmod(F.hash("id"), F.lit(partition_spec[1])).alias(partition_spec[0]),
            F.explode(F.sequence(F.lit(0), F.lit(replication_spec[1] - 1))).alias(
                replication_spec[0]
            ),
        ).groupBy("query_block", "block")

    query_spec = ("query_block", n_query_blocks)
    candidate_spec = ("block", n_candidate_blocks)
    search = partial(_search_block, k=k, skip_own_id=skip_own_id)
    block_matches = (
        group_by_block_pair(queries, query_spec, candidate_spec)
        .cogroup(group_by_block_pair(candidates, candidate_spec, query_spec))
        .applyInArrow(
            lambda left, right: search(left, right),
            "query_id long, id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return block_matches.select(
        "query_id",
        F.row_number().over(rank_window).alias("rank"),
        F.col("id").alias(id_column),
        "score",
    ).filter(F.col("rank") <= k)


class SortedLists:
    """A block of vectors stored as per-dimension (row, value) lists, by descending magnitude."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def winners(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's unordered top-k row indices and the scan depth it required.

        Bounds are compared as ``score * n_rows - row`` to break ties by the lower row index.
        """
        n_rows = len(self._rows)
        top_rows = np.empty((len(queries), k), int)
        depths = np.empty(len(queries), int)
        active_queries = np.arange(len(queries))
        active_rows = np.arange(n_rows)
        for depth, seen_values, unseen_mask, unseen_bounds in self._read():
            weights = queries[active_queries] * n_rows
            partial_scores = weights @ seen_values[active_rows].T - active_rows
            max_error = (np.abs(weights) * unseen_bounds) @ unseen_mask[
                active_rows
            ].astype(seen_values.dtype).T
            lower = partial_scores - max_error
            upper = partial_scores + max_error
            may_qualify = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            done = may_qualify.sum(axis=1) == k
            top_rows[active_queries[done]] = active_rows[
                may_qualify[done].nonzero()[1]
            ].reshape(-1, k)
            depths[active_queries[done]] = depth
            if done.all():
                break
            active_queries = active_queries[~done]
            active_rows = active_rows[may_qualify[~done].any(axis=0)]
        return top_rows, depths

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Scan all lists sequentially, consuming half of the remaining entries at each step.

        Yields the scan depth, the values seen so far, a mask of unseen entries, and each list's
        upper bound on the magnitude of its unseen values.
        """
        n_rows, n_dims = self._rows.shape
        seen_values = np.zeros_like(self._values)
        unseen_mask = np.ones((n_rows, n_dims), bool)
        depth = 0
        while depth < n_rows:
            start, depth = depth, (depth + n_rows + 1) // 2
            np.put_along_axis(
                seen_values, self._rows[start:depth], self._values[start:depth], axis=0
            )
            np.put_along_axis(unseen_mask, self._rows[start:depth], False, axis=0)
            yield depth, seen_values, unseen_mask, np.abs(
                self._values[min(depth, n_rows - 1)]
            )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    query_ids, weights = _as_matrix(queries)
    ids, vectors = _as_matrix(candidates)
    n_dims = min(weights.shape[1], vectors.shape[1])
    weights = weights[:, :n_dims]
    vectors = vectors[:, :n_dims]
    # Use doubles for speed, falling back to Python integers if they could lose precision.
    score_bound = np.abs(weights).max(axis=0) @ np.abs(vectors).max(axis=0).astype(
        float
    )
    exact_dtype = (
        float if 2 * (score_bound + 1) * len(ids) < _MAX_EXACT_DOUBLE_INT else object
    )
    sorted_lists = SortedLists(vectors.astype(exact_dtype))
    # Over-fetch to allow for self-matches and duplicate ids, which are removed below.
    fetch_k = min(k + skip_own_id + np.count_nonzero(ids[1:] == ids[:-1]), len(ids))
    batch_size = max(_BOUNDS_PER_STEP // len(ids), 1)
    matches = []
    for start in range(0, len(query_ids), batch_size):
        batch_weights = weights[start : start + batch_size]
        top_rows, _ = sorted_lists.winners(batch_weights.astype(exact_dtype), fetch_k)
        scores = np.einsum("qd,qkd->qk", batch_weights, vectors[top_rows])
        batch_query_ids = np.broadcast_to(
            query_ids[start : start + batch_size, None], top_rows.shape
        )
        is_valid = (batch_query_ids != ids[top_rows]) | (not skip_own_id)
        matches.append(
            pa.table(
                [batch_query_ids[is_valid], ids[top_rows][is_valid], scores[is_valid]],
                schema=_MATCH_SCHEMA,
            )
        )
    grouped_matches = pa.concat_tables(matches).group_by(
        ["query_id", "id"], use_threads=False
    )
    return grouped_matches.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vector matrix of the distinct rows, sorted by id."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    rows = np.unique(np.column_stack([table["id"].to_numpy(), matrix]), axis=0)
    return rows[:, 0], rows[:, 1:]
