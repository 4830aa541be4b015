"""WARC 1.1 records as DataFrame rows, with column expressions to build and parse their headers.

Record DataFrames follow ``RECORD_SCHEMA``. ``header`` holds the exact bytes preceding the ``payload``: the WARC
header and, for HTTP messages, the HTTP header. A serialized record is ``header + payload + TERMINATOR``.
``source`` and ``position`` track each record's provenance and serve as the sort key.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import keep
from tickertone.llm.texts import let
from tickertone.operators.joins import join_skewed

RECORD_SCHEMA = "source string, position long, header binary, payload binary"
TERMINATOR = b"\r\n\r\n"
# WARC extension field holding the ID of the record's source page.
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/%s/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Maps bytes one-to-one to characters, so headers round-trip losslessly through string operations.
_BINARY_CHARSET = "ISO-8859-1"
_BLOCK_FIELDS_PATTERN = (
    "WARC-Type|WARC-Block-Digest|WARC-Payload-Digest|WARC-Truncated|Content-Length"
)


def sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, following the WARC convention."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = [
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def _warc_header() -> Column:
    """Return the WARC header as a string, without the trailing line breaks."""
    return F.substring_index(
        F.decode("header", _BINARY_CHARSET), TERMINATOR.decode(), 1
    )


def header_field(name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, returning null if it is missing."""
    values = F.regexp_extract_all(
        _warc_header(), F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)")
    )
    return F.make_valid_utf8(
        F.encode(F.rtrim(F.get(values, 0)), _BINARY_CHARSET).cast("string")
    )


def _format_header_fields(fields: dict[str, Column | str]) -> Column:
    """Serialize non-null fields as UTF-8 header lines, followed by the terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", *lines).cast("binary"), F.lit(TERMINATOR))


def _escape_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in a URL, since they would corrupt the header."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    return F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), escape_char), ""),
    ).otherwise(url)


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. ``position`` is the page ID. A null or empty
    URL becomes ``about:blank``. Every record gets a unique ID, even for duplicate rows or rows with no page ID.
    """
    payload = F.col("payload")
    url = F.col("url").cast("string")
    http_header = F.concat(
        F.lit(b"HTTP/1.1 200 OK\r\n"),
        _format_header_fields(
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.length(payload),
            }
        ),
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")),
        "WARC-Date": (captured_at or datetime.now())
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": F.when(url != "", _escape_uri(url)).otherwise("about:blank"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1(payload)),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header).cast("long") + F.length(payload),
    }
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select("page_id", "url", html.alias("payload")).select(
        F.lit(None).cast("string").alias("source"),
        F.col("page_id").cast("long").alias("position"),
        F.concat(
            F.lit(b"WARC/1.1\r\n"), _format_header_fields(fields), http_header
        ).alias("header"),
        payload,
    )


def capture_reference() -> Column:
    """Return the struct of ``id``, ``uri`` and ``date`` that a revisit uses to reference its original record."""
    field_names = {
        "id": "WARC-Record-ID",
        "uri": "WARC-Target-URI",
        "date": "WARC-Date",
    }
    return F.struct(
        [header_field(field).alias(name) for name, field in field_names.items()]
    )


def revisit_header(original: Column, digest: Column) -> Column:
    """Rewrite a response header for a revisit record that has no payload and points to a :func:`capture_reference`.

    The HTTP header and all WARC fields unrelated to the payload are preserved byte for byte.
    """
    warc_header = _warc_header()
    http_header = F.substr("header", F.length(warc_header) + len(TERMINATOR) + 1)
    preserved_lines = F.regexp_replace(
        warc_header, rf"\r\n(?i:{_BLOCK_FIELDS_PATTERN}):[^\r]*(\r\n[ \t][^\r]*)*", ""
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": F.format_string(
            _REVISIT_PROFILE, F.regexp_extract(warc_header, r"^WARC/(\S+)", 1)
        ),
        "WARC-Refers-To": original.id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Truncated": "length",
        "Content-Length": F.length(http_header),
    }
    return F.concat(
        F.encode(preserved_lines, _BINARY_CHARSET),
        F.lit(b"\r\n"),
        _format_header_fields(fields),
        http_header,
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit against its original record.

    The output has ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (both computed from
    the full payload), and ``refers_to`` (a revisit's original page ID). The last three are null for a revisit
    whose original is missing from ``records``. The input is read once, eagerly.
    """
    page_id = header_field(PAGE_ID_FIELD).try_cast("long")
    payload = F.col("payload")
    payload_info = F.struct(
        F.length(payload).cast("long").alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
    )
    fields = {
        "url": "Target-URI",
        "record_type": "Type",
        "record_id": "Record-ID",
        "original_id": "Refers-To",
    }
    header_columns = [
        header_field(f"WARC-{field}").alias(name) for name, field in fields.items()
    ]
    captures = keep(
        records.select(
            page_id.alias("page_id"), *header_columns, payload_info.alias("content")
        ),
        "captures",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    base_columns = ["page_id", "url", "record_type"]
    # Deduplicate by record ID so that a record read twice does not fan out the join with its revisits.
    originals = captures.filter(~is_revisit).groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = originals.agg(
        F.min(F.struct("page_id", "content")).alias("original")
    ).dropna(subset="original_id")
    revisits = join_skewed(
        captures.filter(is_revisit), originals, ["original_id"], "left"
    )
    resolved = revisits.select(
        *base_columns,
        "original.content.*",
        F.col("original.page_id").alias("refers_to"),
    )
    return resolved.unionByName(
        captures.filter(~is_revisit).select(*base_columns, "content.*"),
        allowMissingColumns=True,
    )
