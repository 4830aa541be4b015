"""WARC tests. All pages and records are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.llm import corpora
from tests.support import session_settings
from tickertone.llm import warc_files, warc_records
from tickertone.llm.content_archive import ContentArchive

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\x00é🙂"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>common</p>")
        for page_id in range(400, 100, -1)
    ),
    (1, "http://example.org/a b\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (2, "http://example.org/é", RECORD_LIKE_PAYLOAD),
    (3, None, None),
    (4, "", ""),
    (5, "http://example.org/twice", "twice"),
    (5, "http://example.org/twice", "twice"),
    (None, None, "no id"),
    (6, None, "no id"),
    (7, "http://example.org/long", "long " * 3_500_000),
]


def base32_sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_type, block, *fields):
    header = [
        b"WARC/1.0",
        b"warc-type:" + record_type,
        *fields,
        b"Content-Length:  %d" % len(block),
    ]
    return b"\r\n".join([*header, b"", block, b"\r\n"])


def make_response(record_id, payload):
    fields = (
        b"WARC-Record-ID: <urn:test:%d>" % record_id,
        b"Content-Type: application/http",
        b"WARC-Block-Digest: x:y",
    )
    return make_record(
        b"response",
        b"HTTP/1.1 200 OK\r\nServer: \xff%d\r\n\r\n" % record_id + payload,
        *fields,
    )


def members(directory):
    """Yield the decompressed content of each non-empty gzip member in a directory's WARC files."""
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield from filter(None, [decompressor.decompress(remaining)])
            remaining = decompressor.unused_data


def read_restored_records(archive):
    return Counter(
        row.header + row.payload + b"\r\n\r\n" for row in archive.records().collect()
    )


def stored_payloads(archive_dir):
    return sorted(pq.read_table(archive_dir / "payloads")["payload"].to_pylist())


@pytest.fixture(scope="module")
def page_archive(spark, tmp_path_factory):
    pages_df = corpora.with_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    archive = ContentArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.add(
        warc_records.build_response_records(pages_df, datetime(2024, 1, 2, tzinfo=UTC)),
        "pages",
    )
    return archive


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, page_archive, min_bytes
):
    warc_files.write_warc(
        page_archive.deduplicated(min_bytes),
        str(tmp_path / "warc"),
        records_per_file=100,
    )
    expected, first_ids = Counter(), {}
    for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 10**9):
        payload = (html or "").encode()
        refers_to = first_ids.get(payload) if len(payload) >= min_bytes else None
        expected[
            page_id,
            len(payload),
            base32_sha1(payload),
            "revisit" if refers_to else "response",
            refers_to,
        ] += 1
        first_ids.setdefault(payload, page_id)
    rows = warc_records.list_captures(
        warc_files.read_warc(spark, str(tmp_path / "warc"))
    ).collect()
    assert (
        Counter(
            (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
            for r in rows
        )
        == expected
    )
    urls = [
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        "http://example.org/é",
        "about:blank",
        "about:blank",
    ]
    assert {(row.page_id, row.url) for row in rows} >= set(enumerate(urls, 1))

    headers = {}
    for member in members(tmp_path / "warc"):
        header, _, block = member.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert block[
            int(fields["Content-Length"]) :
        ] == b"\r\n\r\n" and block.startswith(b"HTTP/1.1 200 OK\r\n")
        headers[fields["WARC-Record-ID"]] = fields
    assert len(headers) == len(PAGES)
    for fields in headers.values():
        original = headers[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (original["WARC-Type"], original["WARC-Date"]) == (
            "response",
            "2024-01-02T00:00:00Z",
        )
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_external_records_are_restored_byte_for_byte_from_deduplicated_payloads(
    spark, tmp_path
):
    image = bytes(range(256)) * 4
    first_crawl = [
        make_record(b"warcinfo", b"software: none"),
        make_response(1, image),
        make_response(2, image),
        make_record(b"resource", image),
    ]
    second_crawl = [
        make_response(3, image),
        make_response(4, b"new"),
        make_record(b"request", b"GET /", b"Content-Type: application/http"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_crawl))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, second_crawl)))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    original_write = ContentArchive._write

    def interrupt_header_write(self, table, *args):
        if table == "headers":
            raise KeyboardInterrupt
        original_write(self, table, *args)

    archive.add(warc_files.read_warc(spark, str(tmp_path / "1.warc")), "crawl 2024/1")
    second_crawl_df = warc_files.read_warc(spark, str(tmp_path / "2.warc.gz"))
    with mock.patch.object(
        ContentArchive, "_write", interrupt_header_write
    ), pytest.raises(KeyboardInterrupt):
        archive.add(second_crawl_df, "crawl 2024/2")
    assert read_restored_records(archive) == Counter(first_crawl)
    for _ in range(2):
        archive.add(second_crawl_df, "crawl 2024/2")
    assert read_restored_records(archive) == Counter(first_crawl + second_crawl)
    assert stored_payloads(tmp_path / "archive") == sorted(
        [b"software: none", image, b"new", b""]
    )

    revisits = [
        row.header
        for row in archive.deduplicated().collect()
        if b"WARC-Type: revisit" in row.header
    ]
    assert len(revisits) == 2
    for header, record_id in zip(sorted(revisits), (2, 3), strict=True):
        assert (
            b"WARC-Refers-To: <urn:test:1>" in header and b"warc/1.0/revisit" in header
        )
        assert (
            header.endswith(b"Server: \xff%d\r\n\r\n" % record_id)
            and b"Block-Digest" not in header
        )
        assert list(warc_files._parse_records(io.BytesIO(header + b"\r\n\r\n"))) == [
            (header, b"")
        ]


@pytest.mark.parametrize("column", ["payload", "address"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, column):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add(
        spark.createDataFrame(
            [(None, 1, b"WARC/1.1\r\n\r\n", b"intact")], warc_records.RECORD_SCHEMA
        ),
        "only",
    )
    for path in list(tmp_path.glob("payloads/*/*.parquet")):
        table = pq.ParquetFile(path).read()
        pq.write_table(
            table.drop_columns(column).append_column(
                column, pa.repeat(b"broken", len(table))
            ),
            path,
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PySparkException, match="Missing or damaged payload"):
        archive.records().collect()


def test_payloads_with_line_breaks_and_arbitrary_bytes_round_trip(spark, tmp_path):
    rng = random.Random(1)
    payloads = [
        bytes(rng.choices(b"\r\n\r\n\x00\xff", k=rng.randrange(300)))
        for _ in range(3000)
    ]
    payloads.append(rng.randbytes(500_000))
    rows = [
        (None, 0, make_record(b"resource", payload)[: -len(payload) - 4], payload)
        for payload in payloads
    ]
    warc_files.write_warc(
        spark.createDataFrame(rows, warc_records.RECORD_SCHEMA).coalesce(2),
        str(tmp_path / "warc"),
    )
    actual = warc_files.read_warc(spark, str(tmp_path / "warc")).collect()
    assert Counter(row[2:] for row in actual) == Counter(row[2:] for row in rows)


def test_uncompressed_files_are_read_in_splits_without_loading_entire_file(
    spark, tmp_path
):
    rng, expected = random.Random(2), []
    fragments = [b"\r", b"\n", b"\r\n\r\n", b"\xff", RECORD_LIKE_PAYLOAD.encode()]
    for name, count in {
        "a.warc": 400,
        "b.warc": 150,
        "c.warc.gz": 20,
        "empty.warc": 0,
    }.items():
        payloads = [
            b"".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)
        ]
        records = [make_record(b"resource", payload) for payload in payloads]
        (tmp_path / name).write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
        expected += [(name, *indexed_record) for indexed_record in enumerate(records)]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4999",
        "spark.sql.sources.binaryFile.maxLength": "4999",
    }
    with session_settings(spark, small_split_conf):
        rows = warc_files.read_warc(spark, str(tmp_path)).collect()
    actual = [
        (
            row.source.rpartition("/")[2],
            row.position,
            row.header + row.payload + b"\r\n\r\n",
        )
        for row in rows
    ]
    assert sorted(actual) == expected


DAMAGED_FILES = {
    "other.warc": b"not a record\r\n",
    "short.warc": make_response(1, b"cut short")[:-9],
    "short.warc.gz": gzip.compress(make_response(1, b"cut short")[:-9]),
    "torn.warc.gz": gzip.compress(make_response(1, b"cut short"))[:-12],
}


@pytest.mark.parametrize("name", DAMAGED_FILES)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, name):
    (tmp_path / name).write_bytes(DAMAGED_FILES[name])
    with pytest.raises((PySparkException, Py4JJavaError), match=name):
        warc_files.read_warc(spark, str(tmp_path)).collect()
