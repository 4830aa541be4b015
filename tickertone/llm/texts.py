"""Column expressions for text, and the table of distinct texts used by the deduplication steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import Scratch, broadcast_if_small

WHITE_SPACE = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def unique_name(purpose: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def readable_text() -> Column:
    """Like :func:`text_or_empty`, but substitute the replacement character for invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split a text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Sort ``(start, end)`` spans and merge overlapping or adjacent ones. Spans must not be nested."""

    def merge(ordered: Column) -> Column:
        opening = F.filter(
            ordered, lambda span, i: (i == 0) | (span.start > F.get(ordered, i - 1).end)
        )
        closing = F.filter(
            ordered,
            lambda span, i: F.coalesce(
                F.get(ordered, i + 1).start > span.end, F.lit(True)
            ),
        )
        return F.arrays_zip(opening.start, closing.end).cast(SPANS_TYPE)

    return let(F.sort_array(spans), merge)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of ``0..length`` not covered by the sorted, disjoint spans, including empty ranges."""
    return F.arrays_zip(
        F.array_prepend(spans.end, 0), F.array_append(spans.start, length)
    ).cast(SPANS_TYPE)


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as a join key in place of the full text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def deduplicate_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each distinct ``text`` with its ``text_id``, ``digest``, ``n_bytes``, ``copies`` count and ``first_id``.

    Duplicates are aggregated before the shuffle, so a text that makes up a third of the rows costs downstream
    steps no more than any other, and those steps do not need ``doc_id`` to be unique.
    """
    grouped = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    # These ids depend on row order; materializing the table makes them stable before anything reads them.
    with_ids = grouped.withColumn("text_id", F.monotonically_increasing_id())
    return scratch.table(
        with_ids.withColumns(
            {"digest": text_digest(), "n_bytes": F.octet_length("text")}
        ),
        "texts",
    )


def join_by_digest(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join a materialized table on the text's ``digest``, adding its other columns as the struct ``name``."""
    digest_col = unique_name("digest")
    lookup = broadcast_if_small(results).select(
        F.col("digest").alias(digest_col),
        F.struct(*results.drop("digest").columns).alias(name),
    )
    return docs.join(lookup, text_digest() == F.col(digest_col), "left").drop(
        digest_col
    )
