"""Line-level deduplication of boilerplate, such as menus and licences, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.joins import (
    KeepStrategy,
    get_keep_aggregate,
    materialize_lookup_table,
    row_key,
    with_group_aggregates,
)
from buyerscope.llm.text import ascii_lower, ascii_strip
from buyerscope.runtime import materialize_as_parquet

_HASH_BYTES = 16


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return each row's id, deduplicated text, original ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` characters that occurs in ``min_documents`` or more documents
    is kept only in the one with the smallest or largest id, depending on ``keep``. Detection
    shuffles only line hashes and positions; each text is then rebuilt from its own row, regardless
    of length.

    Null or empty text counts as one empty line. Rows that share an id count as one document, but
    each produces its own output row. Rows with a null id do not count towards ``min_documents``
    and never keep a repeated line. Other columns are ignored, and empty input returns no rows.
    """
    text = F.coalesce(text_column, F.lit(""))
    split_docs = docs.select(
        row_key(id_column, text).alias("row"), F.split(text, "\n").alias("lines")
    )
    repeated_lines = with_group_aggregates(
        materialize_as_parquet(_hash_lines(split_docs, min_length)),
        "hash",
        F.count_distinct("row.id").alias("documents"),
        get_keep_aggregate(keep)("row.id").alias("keeper"),
        spread_by="row",
        having=F.col("documents") >= min_documents,
    )
    drops_by_row = (
        repeated_lines.filter(~F.col("row.id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.collect_set("position").alias("dropped"))
    )
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    return split_docs.join(
        materialize_lookup_table(drops_by_row, F.size("dropped")), "row", "left"
    ).select(
        F.col("row.id").alias(id_column),
        _join_remaining_lines(F.col("lines"), dropped_positions).alias(text_column),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )


def _hash_lines(split_docs: DataFrame, min_length: int) -> DataFrame:
    lines = split_docs.select(
        "row", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = ascii_strip(F.col("line"))
    digest = F.unhex(F.sha2(ascii_lower(stripped), 256))
    return lines.filter(F.length(stripped) >= min_length).select(
        "row", "position", F.substring(digest, 1, _HASH_BYTES).alias("hash")
    )


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
