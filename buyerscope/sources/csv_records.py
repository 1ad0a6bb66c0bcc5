"""Parse multiline CSV files of any size into records, with one task per input split.

A line break ends a record only if an even number of quotes precede it in the file. The first pass
counts the quotes in each split to determine which splits start inside a quoted value. The second
assembles lines into records within each split. Only records that span splits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.runtime import add_package_to_worker_path
from buyerscope.sources.tables import InputError

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",\n]*)'
_VALID_RECORD_PATTERN = f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?$"
_FRAGMENT_SCHEMA = pa.schema(
    {"record": pa.string(), "seam": pa.int64(), "split_no": pa.int64()}
)


class CsvRecords(NamedTuple):
    """The header line shared by all files, and their data records in a ``record`` column."""

    header: str
    rows: DataFrame


class _Split(NamedTuple):
    """An input split's sequence number, expected header, and seam IDs at its start and end.

    A *seam* is a record that spans splits. Its ID is the number of the split in which it starts.
    """

    number: int
    header: str | None
    seam_before: int | None
    seam_after: int | None


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a CSV file or directory, skipping empty lines and raising on unbalanced quotes."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS is_odd""",
    )
    first_line = lines.filter("start = 0").first()
    header = first_line.value.removesuffix("\r") if first_line else ""
    splits = _plan_splits(lines, header)
    add_package_to_worker_path(spark)

    def assemble_fragments(lines_df: DataFrame) -> DataFrame:
        return lines_df.select("split", "is_odd", "value").mapInArrow(
            partial(_assemble_records, splits),
            "record string, seam long, split_no long",
        )

    records = assemble_fragments(lines).filter("seam IS NULL").select("record")
    if spanned_split_keys := [
        key for key, split in splits.items() if split.seam_before or split.seam_after
    ]:
        sorted_fragments = F.sort_array(F.collect_list(F.struct("split_no", "record")))[
            "record"
        ]
        fragments = assemble_fragments(
            lines.filter(F.col("split").isin(spanned_split_keys))
        ).filter("seam IS NOT NULL")
        merged_df = (
            fragments.groupBy("seam")
            .agg(F.array_join(sorted_fragments, "\n").alias("record"))
            .drop("seam")
        )
        records = records.union(
            merged_df.mapInArrow(partial(map, _validate_quoting), merged_df.schema)
        )
    strip_cr_expr = (
        "IF(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return CsvRecords(
        header, records.selectExpr(f"{strip_cr_expr} AS record").filter("record != ''")
    )


def _plan_splits(lines: DataFrame, header: str) -> dict[int, _Split]:
    """Track quote parity across each file's splits. Collects one small row per split."""
    split_counts = lines.groupBy("file", "start", "split").sum("is_odd").collect()
    splits = {}
    for file, file_splits in groupby(sorted(split_counts), key=lambda row: row.file):
        open_record_id = None
        for _, start, key, odd_line_count in file_splits:
            split_no = len(splits) + 1
            previous_record_id = open_record_id
            if odd_line_count:
                open_record_id = (
                    split_no if (odd_line_count + bool(open_record_id)) % 2 else None
                )
            splits[key] = _Split(
                split_no, None if start else header, previous_record_id, open_record_id
            )
        if open_record_id:
            raise InputError(f"{file} ends inside a quoted value")
    return splits


def _assemble_records(
    splits: Mapping[int, _Split], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keyed_batches = (
        (key.as_py(), batch.filter(pc.equal(batch["split"], key)))
        for batch in batches
        for key in batch["split"].unique()
    )
    for key, split_batches in groupby(keyed_batches, key=lambda item: item[0]):
        yield from _assemble_split_records(
            splits[key], (lines for _, lines in split_batches)
        )


def _assemble_split_records(
    split: _Split, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a split's complete records, plus fragments of cross-split records tagged by seam ID."""

    def build_record_batch(
        lines: pa.Array, offsets: np.ndarray, seam_id: int | None
    ) -> pa.RecordBatch:
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        id_columns = (
            pa.repeat(pa.scalar(n, pa.int64()), len(records))
            for n in (seam_id, split.number)
        )
        return pa.record_batch([records, *id_columns], schema=_FRAGMENT_SCHEMA)

    pending_lines = pa.array([], pa.string())
    is_first_record = True
    for batch in batches:
        starts_in_quotes = len(pending_lines) > 0 or (
            is_first_record and bool(split.seam_before)
        )
        end_indices = np.flatnonzero(
            (np.cumsum(batch["is_odd"]) + starts_in_quotes) % 2 == 0
        )
        offsets = np.concatenate([[0], end_indices + len(pending_lines) + 1])
        lines = pa.concat_arrays([pending_lines, batch["value"]])
        pending_lines = lines[offsets[-1] :]
        if is_first_record and len(end_indices):
            if split.seam_before:
                yield build_record_batch(lines, offsets[:2], split.seam_before)
                offsets = offsets[1:]
            elif split.header is not None:
                if (
                    actual_header := lines[0].as_py().removesuffix("\r")
                ) != split.header:
                    raise InputError(
                        f"the headers {split.header!r} and {actual_header!r} differ"
                    )
                offsets = offsets[1:]
            is_first_record = False
        yield _validate_quoting(build_record_batch(lines, offsets, None))
    if len(pending_lines):
        yield build_record_batch(
            pending_lines, np.array([0, len(pending_lines)]), split.seam_after
        )


def _validate_quoting(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Raise ``InputError`` if stray quotes have merged several records into one."""
    multiline_records = batch["record"].filter(
        pc.match_substring(batch["record"], "\n")
    )
    malformed = multiline_records.filter(
        pc.invert(pc.match_substring_regex(multiline_records, _VALID_RECORD_PATTERN))
    )
    if len(malformed):
        raise InputError(f"there is a stray quote in {malformed[0].as_py()[:200]!r}")
    return batch
