"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df, union_all
from buyerscope.runtime import materialize
from buyerscope.sources import files
from buyerscope.sources.buckets import BucketedTable
from buyerscope.sources.schemas import to_ddl

_VERSION_COLUMN = "stored_version"
_COMMIT_FOLDER_PATTERN = re.compile(r"(?P<first>\d+)-(?P<last>\d+)-\w+")


class _Commit(NamedTuple):
    """A folder with the latest row for each key changed in versions ``first`` to ``last``."""

    first: int
    last: int
    folder: str


class KeyedTable:
    """A versioned, single-writer Parquet table with one row per key.

    Each upsert writes only the changed rows to a new folder, which becomes visible once it is
    marked complete. A failure at any point therefore leaves the previous version readable. Writes
    are idempotent: a ``version`` replayed by a restarted stream is applied only once.

    Folders are bucketed by the first key column, so a batch lookup reads only the relevant buckets
    and does not shuffle them. When there are more than ``max_folders`` commits, the most recent are
    compacted, but never into a much larger one, which keeps write amplification logarithmic.
    Superseded folders are retained, since readers may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        max_folders: int = 16,
        buckets: int = 0,
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = dict(columns)
        self._schema = to_ddl({**columns, _VERSION_COLUMN: "bigint"})
        self._keys = list(keys)
        self._max_folders = max_folders
        self._buckets = buckets

    def next_version(self) -> int:
        """Return the version number for the next upsert, or 0 if the table has no commits."""
        return max((commit.last + 1 for commit in self._live_commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``."""
        commits = self._live_commits(before)
        if len(commits) < 2:
            return self._scan(commits).drop(_VERSION_COLUMN)
        changed_df = self._newest(self._scan(commits[1:]))
        unchanged_df = (
            self._scan(commits[:1])
            .drop(_VERSION_COLUMN)
            .join(changed_df, self._keys, "left_anti")
        )
        return changed_df.unionByName(unchanged_df)

    def matching(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for rows whose first key appears in a materialized batch."""
        key, bucket_cache = self._keys[0], {}
        batch_keys_df = batch_df.select(key).distinct().hint("shuffle_hash")
        matched_dfs = [
            BucketedTable(self._spark, commit.folder, key, self._schema)
            .near(batch_df, bucket_cache)
            .join(batch_keys_df, key, "left_semi")
            for commit in self._live_commits(before)
        ]
        return self._newest(union_all(matched_dfs) if matched_dfs else self._scan([]))

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the committed rows."""
        version = self.next_version() if version is None else version
        commit = self._commit(df, version, version)
        if len(commits := self._live_commits()) > self._max_folders:
            self._fold(commits)
        return self._scan([commit]).drop(_VERSION_COLUMN)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union ``df`` with its ``matching`` rows, apply ``combine`` and upsert the result."""
        version = self.next_version() if version is None else version
        df = self._typed(df)
        if version > 0:
            incoming_df = materialize(df)
            df = self.matching(incoming_df, before=version).unionByName(incoming_df)
        self.upsert(combine(df), version)

    def _fold(self, commits: Sequence[_Commit]) -> None:
        """Compact the two latest commits, plus older ones while at most twice the running size."""
        sizes = [
            files.get_total_bytes(self._spark, commit.folder) for commit in commits
        ]
        start = len(commits) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        to_compact = commits[start:]
        self._commit(
            self._newest(self._scan(to_compact)),
            to_compact[0].first,
            to_compact[-1].last,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._columns), _VERSION_COLUMN).alias("newest")
        return df.groupBy(*self._keys).agg(latest_row).select("newest.*")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._columns.items()
            )
        )

    def _commit(self, df: DataFrame, first: int, last: int) -> _Commit:
        folder = f"{self._path}/{first:010d}-{last:010d}-{uuid.uuid4().hex}"
        versioned_df = self._typed(df).withColumn(
            _VERSION_COLUMN, F.lit(last).cast("bigint")
        )
        BucketedTable.write(versioned_df, folder, self._keys[0], self._buckets)
        return _Commit(first, last, folder)

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the widest completed commits that cover each version once, oldest first."""
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_names(self._spark, self._path)
        )
        commits = (
            _Commit(int(match["first"]), int(match["last"]), f"{self._path}/{match[0]}")
            for match in filter(None, matches)
        )
        live_commits: list[_Commit] = []
        for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
            is_before_cutoff = before is None or commit.last < before
            if is_before_cutoff and files.is_finished(self._spark, commit.folder):
                live_commits.insert(0, commit)
                before = commit.first
        return live_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(commit.folder for commit in commits)
        )
