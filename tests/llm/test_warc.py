"""Tests for writing and reading WARC archives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscope.frames import create_local_df
from buyerscope.llm.warc import read_archives, read_pages, write_archives
from buyerscope.llm.warc_format import format_record, read_records
from buyerscope.sources.tables import InputError
from tests.llm.corpora import random_text, with_colliding_columns
from tests.support import assert_same_rows

VALID_RECORD = format_record({"WARC-Type": "resource"}, b"intact", 6)


def read(archive):
    return list(read_records(io.BytesIO(archive)))


def make_altered_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def make_pages_df(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


@given(st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n") | st.just(VALID_RECORD)))
def test_arbitrary_blocks_round_trip_in_separate_gzip_members(blocks):
    members = [format_record({"WARC-Type": "resource"}, block, 1) for block in blocks]
    archive = b"".join(members)
    records = read(archive)
    assert [(rec.payload, rec.error) for rec in records] == [
        (block, None) for block in blocks
    ]
    assert all(
        archive[rec.offset :].startswith(member)
        for rec, member in zip(records, members)
    )


def test_reads_records_around_buffer_size_boundary():
    random_bytes = random.Random(0).randbytes(200_000)
    blocks = [random_bytes[:size] for size in range(16_100, 16_400)] + [
        random_bytes,
        bytes(5_000_000),
    ]
    archive = b"".join(
        format_record({"Long": "x" * (len(b) // 100)}, b, 1) for b in blocks
    )
    assert [rec.payload for rec in read(archive)] == blocks


@pytest.mark.parametrize(
    "member, error",
    [
        (make_altered_record(b"intact", b"broken"), "bad_digest"),
        (make_altered_record(b"Length: 6", b"Length: 5"), "bad_length"),
        (make_altered_record(b"Length: 6", b"Length: 99999999999"), "bad_length"),
        (make_altered_record(b"Length: 6", b"Length: six"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "bad_length"),
        (VALID_RECORD[:-8] + bytes(8), "bad_gzip"),
        (b"junk" * 9000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(member, error):
    assert [rec.error for rec in read(VALID_RECORD + member + VALID_RECORD)] == [
        None,
        error,
        None,
    ]


def test_reports_truncation_at_any_offset():
    for end in range(1, len(VALID_RECORD)):
        assert [rec.error for rec in read(VALID_RECORD + VALID_RECORD[:end])] == [
            None,
            "truncated",
        ]


def test_validates_records_from_third_party_writers():
    block = b"HTTP/1.1 200 OK\r\nServer: one\r\n two\r\n\r\nbody"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\ncontent-length: %d\r\n\r\n"
    ) % (base64.b32encode(hashlib.sha1(b"body").digest()), len(block))
    record = header + block + b"\r\n\r\n"
    valid, corrupt = read(
        gzip.compress(record) + gzip.compress(record.replace(b"body", b"tail"))
    )
    assert (valid.payload, valid.http_headers, valid.error) == (
        b"body",
        {"server": "one two"},
        None,
    )
    assert corrupt.error == "bad_digest"


def test_edge_case_pages_round_trip(spark, tmp_path):
    html = random_text(0, 30_000) + "é\x00"
    archive_dir = str(tmp_path / "odd é%20 name")
    rows = [
        (1, "a b\r\nX: y", html),
        (1, "u", html),
        (2, None, html),
        (None, "u", html),
    ]
    write_archives(make_pages_df(spark, [*rows, (2, "u", None)]), archive_dir)
    actual = (
        read_pages(spark, archive_dir)
        .select("page_id", "url", "html", "refers_to")
        .collect()
    )
    expected = [
        (1, "a%20b%0D%0AX:%20y", html, None),
        (1, "u", html, None),
        (2, "u", "", None),
    ]
    assert_same_rows(
        actual, [*expected, (2, "about:blank", None, 1), (None, "u", html, None)]
    )
    records = [row.fields for row in read_archives(spark, archive_dir).collect()]
    [target] = [
        fields["warc-refers-to"]
        for fields in records
        if fields["warc-type"] == "revisit"
    ]
    assert {
        fields["page-id"] for fields in records if fields["warc-record-id"] == target
    } == {"1"}


def test_write_rejects_non_empty_directory_and_read_fails_on_corrupt_archive(
    spark, tmp_path
):
    pages_df = make_pages_df(spark, [(1, "u", "html")])
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(InputError, match="not empty"):
        write_archives(pages_df, str(tmp_path))
    [archive] = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(Exception, match="truncated at byte 0"):
        read_pages(spark, str(tmp_path)).collect()
