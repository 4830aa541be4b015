"""Read and write WARC files using Spark's built-in file sources, on any file system that Spark supports."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import batches, staging
from tickertone.llm.warc_records import RECORD_SCHEMA, TERMINATOR
from tickertone.sources import files

_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def _compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, omitting the last byte, which Spark writes as the line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero for records under 16 MiB.
    Larger records are followed by an empty gzip member, which readers skip.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_warc(
    records: DataFrame, location: str, records_per_file: int = 10_000, level: int = 1
) -> None:
    """Write ``.warc.gz`` files to a new directory, compressing each record separately so readers can seek to it."""
    spark = records.sparkSession

    def compress(batch: pa.RecordBatch) -> batches.Columns:
        rows = zip(
            batch["header"].to_pylist(), batch["payload"].to_pylist(), strict=True
        )
        return [
            [
                _compress_record(header + payload + TERMINATOR, level)
                for header, payload in rows
            ]
        ]

    lines = batches.map_partitions(
        records.select("header", "payload"),
        lambda part: map(compress, part),
        "line binary",
    )
    with staging.writing(spark):
        writer = lines.select(F.col("line").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(location, compression="none", lineSep="\0")
    for name in files.list_names(spark, location):
        if name.endswith(".txt"):
            files.rename(
                spark,
                files.join_path(location, name),
                files.join_path(location, f"{name[:-4]}.warc.gz"),
            )


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Records are length-delimited, so payloads may contain any bytes."""
    for first_line in stream:
        if first_line.isspace():
            continue
        lines = [first_line]
        while first_line.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("expected a WARC header with a Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(TERMINATOR)) != TERMINATOR:
            raise ValueError("a record does not end where its Content-Length says")
        *http_header, payload = (
            block.partition(TERMINATOR)
            if _HTTP_CONTENT_TYPE.search(header)
            else [block]
        )
        yield b"".join([header, *http_header]), payload


class _ChunkStream(io.RawIOBase):
    """A readable stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _iter_file_records(
    file_path: str, chunks: Iterable[bytes]
) -> Iterator[tuple[str, int, bytes, bytes]]:
    try:
        for position, record in enumerate(
            _parse_records(io.BufferedReader(_ChunkStream(chunks)))
        ):
            yield file_path, position, *record
    except ValueError as error:
        raise ValueError(f"{file_path} is damaged: {error}") from error


def _read_files(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    rows = (
        row
        for batch in partition
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    pending, pending_bytes = [], 0
    for file_path, file_rows in groupby(rows, itemgetter(0)):
        for record in _iter_file_records(file_path, map(itemgetter(1), file_rows)):
            pending.append(record)
            pending_bytes += len(record[2]) + len(record[3])
            if pending_bytes >= _BATCH_BYTES:
                yield list(zip(*pending, strict=True))
                pending, pending_bytes = [], 0
    if pending:
        yield list(zip(*pending, strict=True))


def _pieces(
    spark: SparkSession, location: str, separator: bytes, gzipped: bool
) -> DataFrame:
    """Read the gzipped or uncompressed files as separator-terminated chunks, each with its input split's offset."""
    lines = spark.read.text(location, lineSep=separator.decode())
    chunk = F.concat(F.col("value").cast("binary"), F.lit(separator)).alias("piece")
    matching_lines = lines.filter(
        F.col("_metadata.file_name").endswith(".gz") == gzipped
    )
    return matching_lines.select(
        "_metadata.file_path", chunk, "_metadata.file_block_start"
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the records of all WARC files at a location, with each record's source file and position in it.

    Each file is streamed through one task, so memory usage depends on the largest record, not the file size. Spark
    splits uncompressed files mid-record, so their chunks are first shuffled back into order; ``.gz`` files need no
    shuffle. An empty file yields no records, and a corrupt file raises an error that includes its path.
    """
    gzipped = _pieces(spark, location, TERMINATOR, gzipped=True)
    # The terminator can overlap itself, so input splits could disagree on its start. A single byte is unambiguous.
    plain = _pieces(spark, location, b"\r", gzipped=False).withColumn(
        "number", F.monotonically_increasing_id()
    )
    sorted_plain = plain.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "number"
    )
    chunks = gzipped.select("file_path", "piece").union(
        sorted_plain.select("file_path", "piece")
    )
    return batches.map_partitions(chunks, _read_files, RECORD_SCHEMA)
