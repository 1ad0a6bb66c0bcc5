"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.runtime import materialize_as_parquet

KeepStrategy = Literal["smallest", "largest"]

NUM_SALTS = 1024
MAX_BROADCAST_VALUES = 1_000_000


def get_keep_aggregate(keep: KeepStrategy) -> Callable[[Column | str], Column]:
    """Return the aggregate function that selects the id to keep from a group."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.min if keep == "smallest" else F.max


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` into ``NUM_SALTS`` buckets, so salts are deterministic on task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def row_key(id_column: Column | str, content: Column | str) -> Column:
    """Build a join key from the id and a content hash, allowing for null or non-unique ids."""
    identifier = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.struct(identifier.alias("id"), F.xxhash64(content).alias("content"))


def materialize_lookup_table(
    df: DataFrame, values_per_row: Column | int = 1
) -> DataFrame:
    """Materialize a lookup table of fixed-width values to join to rows that are costly to shuffle.

    Tables with at most ``MAX_BROADCAST_VALUES`` values are broadcast; larger ones use a shuffle join.
    """
    materialized = materialize_as_parquet(df)
    num_values = materialized.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return (
        F.broadcast(materialized)
        if num_values <= MAX_BROADCAST_VALUES
        else materialized
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a join input by semi-joining the materialized ``keys``, if they can be broadcast."""
    if keys.count() > MAX_BROADCAST_VALUES:
        return df
    return df.join(F.broadcast(keys), keys.columns, "semi")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: Column | bool = True,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this never shuffles all of a key's rows to one partition. Rows are aggregated
    map-side, and the result is replicated for each ``spread_by`` salt that occurs with the key.
    """
    salted = df.withColumn("salt", salt(spread_by))
    aggregated = salted.groupBy(key).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    return _join_by_salt(salted, aggregated.filter(F.lit(having)), key)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Salt ``df``, which may be arbitrarily skewed, and join it to a table with few rows per key."""
    salted = df.withColumn("salt", salt(spread_by))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"))
    return _join_by_salt(salted, lookup.join(salts_by_key, key), key, how)


def _join_by_salt(
    salted: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    replicated = lookup.withColumn("salt", F.explode("salt"))
    return salted.join(replicated, [key, "salt"], how).drop("salt")
