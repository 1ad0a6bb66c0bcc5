"""Write web pages to WARC archives and read archives into a DataFrame.

Tasks stream files through PyArrow filesystems, so the folder must be accessible to PyArrow on every
executor: HDFS, S3, Google Cloud Storage or a shared mount.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from buyerscope.llm.joins import (
    materialize_lookup_table,
    row_key,
    with_group_aggregates,
)
from buyerscope.llm.warc_format import format_record, read_records
from buyerscope.llm.workers import SLICE_BYTES, bounded_slices, map_partitions
from buyerscope.runtime import materialize_as_parquet
from buyerscope.sources import files
from buyerscope.sources.tables import InputError

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is stored as a response, and the rest as revisit records that reference it. Only
    digests are shuffled to find duplicates. Each task writes one archive to a temporary file and
    renames it on completion, so retries leave no partial or duplicate archives.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``; spaces and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and a row with
    a null id is always a response. Other columns are ignored, and empty input produces a folder
    with no archives.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise InputError(f"{folder} is not empty; name a new folder for the archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    dedup_candidates = hashed_pages.where(
        F.octet_length("payload") >= min_revisit_bytes
    )
    duplicates = with_group_aggregates(
        materialize_as_parquet(dedup_candidates.select("page_id", "digest")),
        "digest",
        F.min("page_id").alias("refers_to"),
        F.count("page_id").alias("copies"),
        spread_by="page_id",
        having=F.col("copies") > 1,
    )
    join_key = row_key("page_id", "digest").alias("row")
    revisits = duplicates.where(F.col("page_id") != F.col("refers_to")).select(
        join_key, "refers_to"
    )
    records = hashed_pages.select("*", join_key).join(
        materialize_lookup_table(revisits.distinct()), "row", "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, files.to_qualified_uri(spark, folder), date, compression_level
    )
    map_partitions(records.drop("row"), write_partition, "archive string").count()
    files.mark_finished(spark, folder)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at ``path``, streaming each within one task.

    Returns ``archive`` and the fields of ``warc_format.Record``. Lengths, checksums and digests are
    validated. A corrupt record produces a row with ``error`` set, and later records are still read.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    archives = files_df.select(F.col("_metadata.file_path").alias("archive"))
    return map_partitions(archives, _read_archives, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``write_archives``, failing the query on any corrupt record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, the ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``html``, which is null for revisit records.
    """
    if not files.is_finished(spark, folder):
        raise InputError(f"the archives at {folder} were not written to their end")
    fields = F.col("fields")
    is_response = fields["warc-type"] == "response"
    error_message = F.format_string("%s at byte %d of %s", "error", "offset", "archive")
    integrity_check = F.when(F.col("error").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    content_length = F.col("http_headers")["content-length"].cast("long")
    return (
        read_archives(spark, folder)
        .where(integrity_check)
        .select(
            fields["page-id"].cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            fields["refers-to-page-id"].cast("long").alias("refers_to"),
            F.when(is_response, F.octet_length("payload"))
            .otherwise(content_length)
            .alias("payload_bytes"),
            F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            F.when(is_response, F.col("payload").cast("string")).alias("html"),
        )
    )


def _write_archive(
    folder_uri: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = chain.from_iterable(map(bounded_slices, batches))
    pages = chain.from_iterable(batch.to_pylist() for batch in slices)
    if (first_page := next(pages, None)) is None:
        return
    filesystem, folder = FileSystem.from_uri(folder_uri)
    task_context = TaskContext.get()
    temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    archive_path = f"{folder}/part-{task_context.partitionId():06d}.warc.gz"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for page in chain([first_page], pages):
            stream.write(format_record(*_build_page_record(date, **page), level))
    filesystem.move(temp_path, archive_path)
    yield pa.record_batch({"archive": [archive_path]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None,
) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER % len(payload)
    if refers_to is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return fields | revisit_fields, http_header


def _record_id(date: str, page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record id so a revisit can reference a response in another archive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest.hex()}').urn}>"


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_uri in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        # Spark leaves non-ASCII characters unescaped in URIs, which Arrow rejects.
        filesystem, path = FileSystem.from_uri(
            quote(archive_uri, safe=string.punctuation)
        )
        with BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
            for record in read_records(stream):
                rows.append({"archive": archive_uri, **record._asdict()})
                buffered_bytes += (
                    len(record.payload or b"")
                    + sum(map(len, record.fields.values()))
                    + 1
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
