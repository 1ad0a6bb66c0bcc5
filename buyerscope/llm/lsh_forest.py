"""An LSH forest over MinHash signatures, with each tree represented by its sorted labels.

A document's *label* is a slice of its signature, taken at a different offset for each tree. Sorting
the labels makes those with the longest common prefix adjacent. The first ``root_depth`` values of a
label are its *root* bucket; documents that share no root in any tree are never compared.

A region's depth adapts to its density: below the root, the prefix grows until at most ``leaf_size``
documents share it. A root bucket with more documents than that is flagged as *crowded*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.shingles import VALUE_BYTES
from buyerscope.llm.workers import map_partitions
from buyerscope.runtime import materialize_as_parquet

_CANDIDATE_SCHEMA = "id long, other long, depth long, root long, crowded boolean"


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and search. Use ``for_threshold`` to choose the number of trees."""

    trees: int
    root_depth: int = 5
    max_depth: int = 12
    leaf_size: int = 4

    @classmethod
    def for_threshold(cls, percent: int, max_miss_rate: float = 1e-5) -> LSHForest:
        """Size a forest for a false negative rate of at most ``max_miss_rate`` at the threshold.

        A pair is missed if it shares no root, which is far less likely for more similar pairs.
        Lower thresholds use a smaller root depth.
        """
        similarity = min(percent, 95) / 100
        depth = min(max(round(math.log(1 / 3, similarity)), 1), cls.root_depth)
        return cls(math.ceil(math.log(max_miss_rate, 1 - similarity**depth)), depth)

    @property
    def signature_length(self) -> int:
        """The number of MinHash values required; the roots of different trees do not overlap."""
        return (self.trees - 1) * self.root_depth + self.max_depth

    def search(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Index rows of ``id`` and ``signature`` in all trees and return two materialized tables.

        The first holds candidate pairs: ``id``, ``other``, the ``depth`` of their common prefix,
        and whether their root is ``crowded``. There are fewer than ``leaf_size`` per document and
        tree. The second holds the ``root`` and ``id`` of every member of a crowded root. Range
        partitioning splits large roots across partitions, so a root can be of any size.
        """
        start = F.col("tree") * (self.root_depth * VALUE_BYTES) + 1
        root_bytes = self.root_depth * VALUE_BYTES
        branch_bytes = (self.max_depth - self.root_depth) * VALUE_BYTES
        labels = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        ).select(
            F.xxhash64("tree", F.substring("signature", start, root_bytes)).alias(
                "root"
            ),
            F.substring("signature", start + root_bytes, branch_bytes).alias("branch"),
            "id",
        )
        sorted_labels = labels.repartitionByRange(*labels.columns).sortWithinPartitions(
            *labels.columns
        )
        candidates = materialize_as_parquet(
            map_partitions(sorted_labels, self._scan, _CANDIDATE_SCHEMA)
        )
        return (
            candidates.filter("id != other").drop("root"),
            candidates.filter("id = other AND crowded").select("root", "id"),
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pair each label with the next label in its root and with all later labels in its leaf.

        A label in a crowded root is also paired with itself to record its membership.
        """
        for batch in filter(len, batches):
            roots = batch["root"].to_numpy()
            ids = batch["id"].to_numpy()
            prefix_lengths = self._common_prefixes(roots, batch["branch"])
            region_depths = self._region_depths(prefix_lengths)
            # The first and last roots may continue in another batch or partition, so flag them too.
            is_crowded = (
                (region_depths > self.root_depth)
                | (roots == roots[0])
                | (roots == roots[-1])
            )
            pair_depths = np.full(len(ids), self.max_depth)
            for offset in range(min(self.leaf_size, len(ids))):
                if offset:
                    pair_depths = np.minimum(
                        pair_depths[:-1], prefix_lengths[offset - 1 :]
                    )
                    rows = np.flatnonzero(
                        pair_depths
                        >= (self.root_depth if offset == 1 else region_depths[offset:])
                    )
                else:
                    rows = np.flatnonzero(is_crowded)
                columns = [
                    ids[rows],
                    ids[rows + offset],
                    pair_depths[rows],
                    roots[rows],
                    is_crowded[rows],
                ]
                yield pa.record_batch(
                    columns, ["id", "other", "depth", "root", "crowded"]
                )

    def _common_prefixes(self, roots: np.ndarray, branches: pa.Array) -> np.ndarray:
        """Return the common prefix length of each pair of adjacent labels; 0 if the roots differ."""
        packed = b"".join(branches.to_numpy(zero_copy_only=False))
        values = np.frombuffer(packed, np.uint16).reshape(len(roots), -1)
        match_lengths = np.logical_and.accumulate(
            values[1:] == values[:-1], axis=1
        ).sum(axis=1)
        return np.where(roots[1:] == roots[:-1], self.root_depth + match_lengths, 0)

    def _region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the length of each label's shortest prefix shared by at most ``leaf_size`` labels."""
        depths = np.full(len(prefix_lengths) + 1, self.root_depth)
        for depth in range(self.root_depth, self.max_depth + 1):
            region_ids = np.concatenate([[0], np.cumsum(prefix_lengths < depth)])
            depths += np.bincount(region_ids)[region_ids] > self.leaf_size
        return depths
