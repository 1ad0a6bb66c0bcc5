"""Pack document pieces into fixed-capacity training sequences without splitting them.

Spark counts the pieces per length, ``packing_plan`` turns that histogram into packing patterns, and
each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.llm.joins import salt
from buyerscope.llm.packing_plan import Slot, plan_packing, assign_slots
from buyerscope.runtime import materialize_as_parquet

_SLOT_SCHEMA = ", ".join(f"{name} long" for name in Slot._fields)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both from 0 without gaps.

    Each piece must have a ``length`` from 1 to ``capacity``, as ``tokenize_into_pieces`` produces;
    any other length raises ``ValueError``. Ties between equal lengths are broken by ``key_columns``,
    which may be null or duplicated: every row gets a unique position. Empty input returns no rows.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    """
    salted = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            salt(*key_columns).alias("salt"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The number of slots depends on the capacity, not on the number of pieces.
    slots = create_local_df(
        pieces.sparkSession,
        assign_slots(plan_packing(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    return (
        _rank_within_length(salted, key_columns)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns ``sequence_id``, the binary token ``ids``, and the ``documents`` and ``offsets`` of the
    pieces, which are used to build attention masks.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", id_column, "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces")[id_column].alias("documents"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(salted: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Rank the pieces of each length from 0, using salts to avoid skew on frequent lengths."""
    length_window = Window.partitionBy("length").orderBy("salt")
    preceding_count = F.sum("count").over(length_window) - F.col("count")
    base_ranks = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("base"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        *(F.col("row")[c] for c in key_columns)
    )
    return salted.join(base_ranks, ["length", "salt"]).select(
        "row",
        "length",
        (F.col("base") + F.row_number().over(salt_window) - 1).alias("rank"),
    )
