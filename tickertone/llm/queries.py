"""Queries that run each corpus operator on a full table in a data directory, replacing long results with digests."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import (
    bpe,
    jaccard,
    language_id,
    lexical_search,
    lm_scoring,
    neighbours,
    packing,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    warc_files,
    warc_records,
)
from tickertone.llm.content_archive import ContentArchive
from tickertone.llm.texts import text_or_empty, total_length, words
from tickertone.sources.files import join_path
from tickertone.sources.tables import landed_location
from tickertone.sources.workspace import temporary_folder


def equivalent_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the brute-force DuckDB SQL equivalent of a query. The query must have a file in ``sql``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text()
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(landed_location(data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    grouped_df = jaccard.group_near_duplicates(
        read_documents(spark, data_dir), jaccard.Similarity(3, 0.9)
    )
    return grouped_df.select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's BPE tokens and end marker into training sequences, recording each segment's position."""
    return packing.pack_texts(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a quarter of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language_id.train_language_id(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter results and host-level results."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = [
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning removed word counts and a digest of the rest."""
    spans = F.col("copied_spans")
    remaining_words = F.col("kept")
    spans_df = substring_dedup.find_copied_passages(read_documents(spark, data_dir))
    return spans_df.withColumn(
        "kept", words(substring_dedup.remove_word_spans(text_or_empty(), spans))
    ).select(
        "doc_id",
        (F.size(remaining_words) + total_length(spans)).alias("n_words"),
        total_length(spans).alias("n_removed"),
        F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings, returning removed byte counts and the remaining text with its digest.

    Many 50-word passages are shorter than 400 bytes and are not removed. ``n_repeated`` includes them by counting
    the bytes covered by 300-byte substrings that occur at least twice.
    """
    spans, text = F.col("removed"), text_or_empty()
    min_lengths = {
        "removed": suffix_dedup.MIN_BYTES,
        "repeated": suffix_dedup.FIFTY_WORDS_BYTES,
    }
    return suffix_dedup.find_repeats_by_length(
        read_documents(spark, data_dir), min_lengths
    ).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remove_byte_spans(text, spans), 256).alias("kept_sha256"),
        total_length(F.col("repeated")).alias("n_repeated"),
        suffix_dedup.remove_text_spans(text, spans).alias("kept_text"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a tenth of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII spans, plus all its spans as a string."""
    spans = F.col("pii_spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: Column) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(landed_location(data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all pages to a content-addressed archive, export it to WARC files and return the captures read back."""
    pages = spark.read.parquet(landed_location(data_dir, "pages"))
    with temporary_folder(spark, "archive") as temp_dir:
        archive = ContentArchive(spark, temp_dir)
        archive.add(warc_records.build_response_records(pages), "pages")
        warc_files.write_warc(archive.deduplicated(), join_path(temp_dir, "warc"))
        captures = warc_records.list_captures(
            warc_files.read_warc(spark, join_path(temp_dir, "warc"))
        )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    benchmark_df = spark.read.parquet(landed_location(data_dir, "benchmark"))
    return lexical_search.search_documents(
        read_documents(spark, data_dir), benchmark_df
    )
