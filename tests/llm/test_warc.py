"""Tests for lossless WARC round trips and per-record reading of third-party or corrupt archives."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, TABLES
from tests.support import assert_same_rows, make_dataframe
from verdictflow.llm import warc_format
from verdictflow.llm.warc import WarcLayout, read_warc, write_warc

CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\n\xff\xfe\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: yes\r\n\r\n"
)
PAYLOAD = b"\xff\xfe\r\n0123456789"


def make_warc_record(record_id, block, record_type="response", length=None, **headers):
    """Build a synthetic WARC record, formatted as a third-party writer might produce it."""
    lines = ["WARC/1.0", f"warc-type:{record_type}", f"WARC-Record-ID:\r\n {record_id}"]
    lines += [
        f"WARC-{key.replace('_', '-')}: {value}"
        for key, value in headers.items()
        if value
    ]
    lines += [
        "Content-Type: application/http",
        f"Content-Length: {length or len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def segments(record_id, block=CHUNKED_RESPONSE, total=None):
    chunks = [block[offset : offset + 9] for offset in range(0, len(block), 9)]
    return [make_warc_record(record_id, chunks[0], Segment_Number=1)] + [
        make_warc_record(
            f"{record_id}/{segment_number}",
            chunk,
            "continuation",
            Segment_Number=segment_number,
            Segment_Origin_ID=record_id,
            Segment_Total_Length=(total or len(block))
            * (segment_number == len(chunks)),
        )
        for segment_number, chunk in enumerate(chunks[1:], 2)
    ]


def test_round_trip_preserves_page_bytes(any_spark, out):
    duplicate_html = "é\r\n\r\nWARC/1.1\r\n" * 300
    rows = [
        (i, f"http://example.org/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(i, "http://example.org/a b\r\n", duplicate_html) for i in range(100, 160)]
    rows += [
        (None, None, duplicate_html),
        *[(200, "urn:twice", duplicate_html)] * 2,
        *[(201, "", "x")] * 2,
    ]
    pages_df = make_dataframe(any_spark, rows, TABLES["pages"])
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("payload", "digest", "original", "key")}
    )
    write_warc(pages_df, out, WarcLayout(segment_bytes=1_001, chunk_bytes=333))

    normalized_urls = {
        None: "about:blank",
        "http://example.org/a b\r\n": "http://example.org/a%20b%0D%0A",
    }
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        is_revisit = html == duplicate_html and page_id != 200
        record_fields = (
            ("revisit", None, 200) if is_revisit else ("response", payload, None)
        )
        expected.append(
            (page_id, normalized_urls.get(url, url), size, digest, None, *record_fields)
        )
    columns = (
        "page_id url payload_bytes payload_digest problem record_type payload".split()
    )
    result_df = read_warc(any_spark, out).select(*columns, "original_page_id")
    assert_same_rows(result_df.collect(), expected)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"WARC-Type: continuation") > 1_000
    )


def test_empty_input_writes_no_records_and_overwrite_raises(spark, out):
    pages_df = make_dataframe(spark, [], TABLES["pages"])
    write_warc(pages_df, out)
    assert read_warc(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages_df, out)


def test_large_uncompressed_archive_is_streamed_without_splitting(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    blocks = {
        f"r{i}": make_warc_record("inner", CHUNKED_RESPONSE) * i for i in range(1, 40)
    }
    archive = b"".join(
        make_warc_record(record_id, block, "resource")
        for record_id, block in blocks.items()
    )
    (tmp_path / "large.warc").write_bytes(archive)
    (tmp_path / "empty.warc").write_bytes(b"")
    result_df = read_warc(session, str(tmp_path)).select("record_id", "payload")
    assert_same_rows(result_df.collect(), blocks.items())
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1000"


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    # The corruption in the records below is intentional.
    valid_segments = segments("whole")
    digest = base64.b32encode(hashlib.sha1(PAYLOAD).digest()).decode()
    gzip_response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip\r\n\r\n" + gzip.compress(PAYLOAD)
    )
    records = [
        *valid_segments[:2:-1],
        *segments("gap")[:3] + segments("gap")[4:],
        *segments("unfinished")[:-1],
        *segments("miscounted", total=5),
        *segments("forked") + segments("forked", CHUNKED_RESPONSE.upper())[2:],
        *segments("large", CHUNKED_RESPONSE * 3),
        make_warc_record("large whole", CHUNKED_RESPONSE * 3),
        make_warc_record("base32", CHUNKED_RESPONSE, Payload_Digest=f"sha1:{digest}"),
        make_warc_record(
            "tampered", CHUNKED_RESPONSE, Payload_Digest=f"sha1:{'0' * 40}"
        ),
        make_warc_record("cut chunk", CHUNKED_RESPONSE[:-25]),
        make_warc_record(
            "overrun", CHUNKED_RESPONSE, length=len(CHUNKED_RESPONSE) + 30
        ),
        make_warc_record("zipped", gzip_response),
        make_warc_record("cut zip", gzip_response[:-5]),
        make_warc_record("no http", b"hello"),
        make_warc_record("no length", b"", length="many"),
        make_warc_record("orphan", b"", "revisit", Refers_To="tampered"),
        make_warc_record("cut off", CHUNKED_RESPONSE)[:-10],
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "two.warc").write_bytes(b"".join(valid_segments[:5]))
    results = read_warc(spark, str(tmp_path), max_bytes=200).collect()
    assert sorted((row.record_id, row.problem or row.payload) for row in results) == [
        ("base32", PAYLOAD),
        ("cut chunk", "bad_chunks"),
        ("cut off", "bad_length"),
        ("cut zip", "bad_coding"),
        ("forked", "conflicting_segments"),
        ("gap", "missing_segment"),
        ("large", "too_large"),
        ("large whole", "too_large"),
        ("miscounted", "wrong_total_length"),
        ("no http", "bad_http"),
        ("no length", "bad_length"),
        ("orphan", "missing_original"),
        ("overrun", "bad_length"),
        ("tampered", "wrong_digest"),
        ("unfinished", "missing_segment"),
        ("whole", PAYLOAD),
        ("zipped", PAYLOAD),
    ]
    assert all(row.payload is None for row in results if row.problem)


@pytest.mark.parametrize("piece_bytes", [7, 2**20])
@pytest.mark.parametrize("length", [1, 4, 6, 9, 301, 100_001, 10**6])
def test_bad_content_length_does_not_affect_other_records(length, piece_bytes):
    # Content-Length is intentionally wrong: too short, overlapping later records, or past EOF.
    valid_records = [make_warc_record(f"{i:04d}", b"hello") for i in range(1_000)]
    archive = b"".join(
        [make_warc_record("wrong", b"hello", length=length), *valid_records] * 2
    )
    chunks = (
        archive[offset : offset + piece_bytes]
        for offset in range(0, len(archive), piece_bytes)
    )
    records = warc_format.iter_records(chunks, max_bytes=2**20)
    assert [
        (headers["warc-record-id"], error or block) for headers, block, error in records
    ] == [
        ("wrong", "bad_length"),
        *((f"{i:04d}", b"hello") for i in range(1_000)),
    ] * 2


def test_bad_content_length_is_not_reported_as_too_large():
    records = warc_format.iter_records(
        [make_warc_record("wrong", b"hello", length=10**12)], max_bytes=100
    )
    assert [error for *_, error in records] == ["bad_length"]
