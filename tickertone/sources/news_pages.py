"""Parse articles from the landed responses of a paginated JSON news API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.dates import iso_instant
from tickertone.sources import files
from tickertone.sources.schemas import NEWS_PAGES, REJECTED_NEWS
from tickertone.sources.tables import read_table

# Default collection range (inclusive, in epoch seconds) and the maximum number of pages per fetch.
SINCE = 1415862000
UNTIL = 1731481200
MAX_PAGES = 149

HTTP_OK = 200

# Leaf fields are read as strings and cast individually, so one malformed field does not affect the others.
ARTICLE_SCHEMA = """
    id string,
    attributes struct<publishOn: string, title: string, commentCount: string, isLockedPro: string>,
    relationships struct<
        author: struct<data: struct<id: string>>,
        secondaryTickers: struct<data: array<struct<id: string>>>
    >
"""
# All documented API fields. Arrays are read as strings to preserve them as JSON.
FULL_ARTICLE_SCHEMA = """
    id string,
    type string,
    attributes struct<
        publishOn: string, title: string, commentCount: string, isLockedPro: string,
        gettyImageUrl: string, videoPreviewUrl: string, videoDuration: string
    >,
    relationships struct<
        author: struct<data: struct<id: string, type: string>>,
        primaryTickers: struct<data: string>,
        secondaryTickers: struct<data: string>,
        otherTags: struct<data: string>
    >
"""
# The name is random so that a payload cannot spoof the end of its envelope.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = f"array<struct<data: array<string>, {_END_MARKER}: boolean>>"
# Detects double-encoded JSON by the escaped quote at the end of each key.
_ESCAPED_KEY_PATTERN = r'\\(?:" *[:\\]|u0022)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAGE_FILE_PATTERN = r"/([^/]+)/([0-9]+)/([0-9]+)\.json\z"


def read_page_files(spark: SparkSession, location: str) -> DataFrame:
    """Read response files stored as ``<symbol>/<fetch id>/<page number>.json``, one row per page."""
    raw_df = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(
        location, wholetext=True
    )
    # The file path is a URI. Escape plus signs first, or url_decode would turn them into spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return raw_df.select(
        F.xxhash64(F.regexp_extract(path, _PAGE_FILE_PATTERN, 0)).alias("page_id"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 2)
        .try_cast("bigint")
        .alias("fetch_id"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 1).alias("request_symbol"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 3)
        .try_cast("int")
        .alias("page_number"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("payload"),
    )


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read landed pages from a table or a directory of JSON response files."""
    if (files.first_data_file(spark, location) or "").endswith(".json"):
        return read_page_files(spark, location)
    return read_table(spark, location, NEWS_PAGES)


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _requote_json_strings(items: Column, payload: Column) -> Column:
    """Restore the quotes on JSON string elements, so double-encoded JSON is not mistaken for an article."""
    values = F.try_variant_get(F.try_parse_json(payload), "$.data", "array<variant>")
    quoted = F.zip_with(
        items,
        values,
        lambda item, value: F.when(_is_string(value), F.to_json(value)).otherwise(item),
    )
    return F.coalesce(F.when(payload.rlike(_ESCAPED_KEY_PATTERN), quoted), items)


def _scalar_text(value: Column, json_path: Column) -> Column:
    """Return the string ``value``, or null if the field at ``json_path`` in ``item`` is an object or array."""
    may_be_nested = value.startswith("{") | value.startswith("[")
    variant = F.try_variant_get(F.try_parse_json("item"), json_path, "variant")
    return F.when(F.when(may_be_nested, ~_is_string(variant)), None).otherwise(value)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``items``, an array with one JSON string per article, or null if the page is invalid.

    A page is valid if the request succeeded and the entire payload is a single object whose ``data`` is an
    array. Spark stops parsing after the first complete JSON value, so the payload is wrapped in an
    envelope whose end marker is only reached if there is no trailing content.
    """
    payload = F.col("payload")
    envelope = F.col("_envelope")
    wrapped = F.concat(F.lit("["), payload, F.lit(f',{{"{_END_MARKER}":true}}]'))
    parsed = F.from_json(
        F.when(F.col("http_status") == HTTP_OK, wrapped),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    is_fully_parsed = (F.size(envelope) == 2) & F.get(envelope, 1)[_END_MARKER]
    items = F.when(
        is_fully_parsed, _requote_json_strings(F.get(envelope, 0)["data"], payload)
    )
    return (
        pages_df.withColumn("_envelope", parsed)
        .withColumn("items", items)
        .drop("_envelope")
    )


def failure_reason(http_status: Column) -> Column:
    """Return the failure reason for an invalid page, based on its HTTP status."""
    return F.when(http_status == HTTP_OK, "bad_payload").otherwise("request_failed")


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def unpack_pages(pages_df: DataFrame) -> DataFrame:
    """Flatten pages into one row per article and one row per failed page, parsing each page once.

    The output has the collected article columns, ``published_utc``, and the page's ``fetched_at`` and
    ``http_status``. Failed pages (``item_index`` of -1) and articles without a parseable publish time
    get a rejection ``reason``. ``raw_text`` is retained for these rows and for articles without an id.
    """
    is_failed = F.col("items").isNull()
    item_index = F.col("item_index")
    items_df = parse_pages(pages_df).select(
        "page_id",
        "fetched_at",
        "http_status",
        F.upper("request_symbol").alias("symbol"),
        F.when(is_failed, failure_reason(F.col("http_status"))).alias("page_failure"),
        F.when(is_failed, F.col("payload")).alias("failed_payload"),
        F.posexplode_outer("items").alias("item_index", "item"),
    )
    # Wrapping from_json in explode stops the optimizer from inlining it into later filters and parsing again.
    parsed_df = items_df.filter(
        item_index.isNotNull() | F.col("page_failure").isNotNull()
    ).withColumn(
        "article",
        F.explode(F.array(F.from_json("item", ARTICLE_SCHEMA, _STRICT_JSON_OPTIONS))),
    )
    published_at = F.col("article.attributes.publishOn")
    locked = F.col("article.attributes.isLockedPro")
    article_id = _parse_integer(F.col("article.id"))
    published_utc = iso_instant(published_at)
    tickers = F.transform(
        "article.relationships.secondaryTickers.data.id",
        lambda ticker, i: _scalar_text(
            ticker, F.format_string("$.relationships.secondaryTickers.data[%d].id", i)
        ),
    )
    return parsed_df.select(
        "page_id",
        F.coalesce(item_index, F.lit(-1)).alias("item_index"),
        "symbol",
        article_id.alias("article_id"),
        _parse_integer(F.col("article.relationships.author.data.id")).alias(
            "author_id"
        ),
        published_at.alias("published_at"),
        _scalar_text(
            F.col("article.attributes.title"), F.lit("$.attributes.title")
        ).alias("title"),
        _parse_integer(F.col("article.attributes.commentCount")).alias("comment_count"),
        F.when(locked.isin("true", "false"), locked == "true").alias("is_locked"),
        F.array_join(tickers, ",").alias("secondary_tickers"),
        published_utc.alias("published_utc"),
        "fetched_at",
        "http_status",
        F.coalesce(
            "page_failure", F.when(published_utc.isNull(), "unreadable_publish_time")
        ).alias("reason"),
        F.when(
            published_utc.isNull() | article_id.isNull(),
            F.coalesce("item", "failed_payload"),
        ).alias("raw_text"),
    )


def flag_missing_ids(unpacked_df: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on articles without an id, for jobs that deduplicate by article."""
    return unpacked_df.withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("article_id").isNull(), "missing_id")),
    )


def filter_accepted(unpacked_df: DataFrame) -> DataFrame:
    """Return the articles that passed validation."""
    return unpacked_df.filter(F.col("reason").isNull())


def filter_rejected(unpacked_df: DataFrame) -> DataFrame:
    """Return the rejected pages and articles to quarantine."""
    return unpacked_df.filter(F.col("reason").isNotNull()).select(REJECTED_NEWS.names)


def published_between(
    unpacked_df: DataFrame, since: int = SINCE, until: int = UNTIL
) -> DataFrame:
    """Return accepted articles published in an inclusive range of epoch seconds. Duplicates are kept."""
    return filter_accepted(unpacked_df).filter(
        F.unix_seconds("published_utc").between(since, until)
    )


def _flatten_struct(
    struct: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield the leaf fields of a nested struct, each aliased to its path in snake case."""
    for field in schema:
        name = prefix + re.sub(r"(?=[A-Z])", "_", field.name).lower()
        if isinstance(field.dataType, StructType):
            yield from _flatten_struct(struct[field.name], field.dataType, f"{name}_")
        else:
            yield struct[field.name].alias(name)


def all_article_fields(pages_df: DataFrame) -> DataFrame:
    """Flatten valid pages into one row per article with all fields as strings, without filtering or casting."""
    df = (
        parse_pages(pages_df)
        .select("page_id", F.posexplode_outer("items").alias("item_index", "item"))
        .filter(F.col("item_index").isNotNull())
        .withColumn(
            "article", F.from_json("item", FULL_ARTICLE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
    )
    return df.select(
        "page_id",
        "item_index",
        *_flatten_struct(F.col("article"), df.schema["article"].dataType),
    )


def pages_to_refetch(pages_df: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return each fetch's missing or failed pages up to its highest requested page, capped at ``max_pages``."""
    fetch_key = ["fetch_id", "request_symbol"]
    page_number = F.col("page_number")
    attempts_df = (
        parse_pages(pages_df)
        .select(
            *fetch_key,
            page_number,
            "fetched_at",
            "page_id",
            "http_status",
            F.col("items").isNotNull().alias("is_good"),
        )
        .groupBy(*fetch_key, page_number)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("fetched_at", "page_id")).alias(
                "last_status"
            ),
            F.bool_or("is_good").alias("is_good"),
        )
    )
    map_entry = F.struct(page_number, F.struct("attempts", "last_status", "is_good"))
    fetches_df = attempts_df.groupBy(fetch_key).agg(
        F.least(F.max(page_number), F.lit(max_pages)).alias("last_page"),
        F.map_from_entries(
            F.collect_list(F.when(page_number.between(1, max_pages), map_entry))
        ).alias("outcomes"),
    )
    outcome = F.try_element_at("outcomes", page_number)
    return (
        fetches_df.filter(F.col("last_page") >= 1)
        .withColumn("page_number", F.explode(F.sequence(F.lit(1), "last_page")))
        .filter(~outcome["is_good"].eqNullSafe(True))
        .select(
            *fetch_key,
            page_number,
            F.coalesce(outcome["attempts"], F.lit(0)).alias("attempts"),
            outcome["last_status"].alias("last_status"),
            F.when(outcome.isNull(), "never_fetched")
            .otherwise(failure_reason(outcome["last_status"]))
            .alias("reason"),
        )
    )
