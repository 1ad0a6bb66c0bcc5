"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL functions.

Each input partition is reduced to a *run* with one entry per distinct text. Each round merges
``fan_in`` adjacent runs and splits the result into ``fan_in`` times as many digest ranges. A task
therefore always merges about one partition's worth of entries from ``fan_in`` runs, and a text with
a billion duplicates takes only one entry per run. The texts themselves are never shuffled.

Runs are sorted and partitioned by a 64-bit digest. To guard against hash collisions, entries with
equal digests are only merged, at every level, if their SHA-256 and byte length also match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.llm.joins import (
    KeepStrategy,
    get_keep_aggregate,
    materialize_lookup_table,
    row_key,
)
from buyerscope.runtime import materialize_as_parquet

_DEDUP_KEYS = ["digest", "sha256", "n_bytes"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: KeepStrategy = "smallest",
    fan_in: int = 16,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and binary ``sha256`` for each row.

    Full texts are compared without normalization; null is treated as empty. ``keep_id`` is the
    smallest or largest id in a duplicate group, and is null only if all of its ids are null.
    Duplicate rows each count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows. ``digest`` computes the 64-bit sort key, which affects
    partition balance but never the result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    keep_agg = get_keep_aggregate(keep)
    text = _null_to_empty(text_column)
    fingerprints = materialize_as_parquet(
        docs.select(
            F.col(id_column).alias("id"),
            F.spark_partition_id().alias("run"),
            digest(text).cast("long").alias("digest"),
            _sha256(text).alias("sha256"),
            F.octet_length(text).alias("n_bytes"),
        )
    )
    leaf_runs = fingerprints.groupBy("run", *_DEDUP_KEYS).agg(
        keep_agg("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    max_run_id = fingerprints.agg(F.max("run")).first()[0] or 0
    merged, num_ranges = leaf_runs, 1
    while num_ranges <= max(max_run_id, 1):
        num_ranges *= fan_in
        merged = _merge_round(merged, fan_in, num_ranges, keep_agg)

    # Join back through the leaf runs to avoid skew: a large group stays spread across its runs.
    duplicate_groups = merged.filter(F.col("group_size") > 1).drop("run")
    groups_by_run = leaf_runs.select("run", *_DEDUP_KEYS).join(
        duplicate_groups, _DEDUP_KEYS
    )
    keep_id = F.coalesce("keep_id", "id")
    return fingerprints.join(groups_by_run, ["run", *_DEDUP_KEYS], "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        "sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return one row per distinct text, with all columns. Identical rows are deduplicated too."""
    dedup_results = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, keep=keep
    )
    duplicate_keys = materialize_lookup_table(
        dedup_results.filter(F.col("group_size") > 1)
        .select(row_key(id_column, "sha256").alias("row"), "kept")
        .distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        row_key(id_column, _sha256(_null_to_empty(text_column))).alias("row"),
    )
    unique_docs = keyed_docs.join(duplicate_keys, "row", "anti")
    canonical_docs = keyed_docs.join(
        duplicate_keys.filter("kept"), "row", "semi"
    ).dropDuplicates(["row"])
    return unique_docs.unionByName(canonical_docs).select("doc.*")


def _merge_round(
    runs: DataFrame, fan_in: int, num_ranges: int, keep_agg: Callable
) -> DataFrame:
    """Merge every ``fan_in`` runs into one, partitioned into ``num_ranges`` sorted digest ranges."""
    digest_range = F.shiftright(F.shiftrightunsigned("digest", 32) * num_ranges, 32)
    sorted_runs = (
        runs.withColumns({"run": F.expr(f"run div {fan_in}"), "range": digest_range})
        .repartition("run", "range")
        .sortWithinPartitions("run", "range", *_DEDUP_KEYS, "keep_id")
    )
    group_window = Window.partitionBy("run", "range", *_DEDUP_KEYS).orderBy("keep_id")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregated = sorted_runs.select(
        "run",
        *_DEDUP_KEYS,
        keep_agg("keep_id").over(unbounded_window).alias("keep_id"),
        F.sum("group_size").over(unbounded_window).alias("group_size"),
        F.row_number().over(group_window).alias("entry"),
    )
    return aggregated.filter(F.col("entry") == 1).drop("entry")


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
