import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.support import session_settings
from tickertone.llm import substring_dedup


def expected_words(documents, length):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, corpora.split_words(text))
        for doc_id, text in documents
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized_docs, reverse=True):
        first_seen.update(
            (tuple(words[start : start + length]), sort_key)
            for start in range(len(words) - length + 1)
        )
    for (doc_id, _), (sort_key, words) in zip(documents, tokenized_docs, strict=True):
        starts = [
            i
            for i in range(len(words) - length + 1)
            if first_seen[tuple(words[i : i + length])] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, documents, length, **options):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    )
    spans_df = substring_dedup.find_copied_passages(docs_df, length, **options)
    rows = spans_df.withColumn(
        "kept", substring_dedup.remove_word_spans(F.col("text"), F.col("copied_spans"))
    ).collect()
    actual = Counter(
        (
            row.doc_id,
            sum(end - start for start, end in row.copied_spans),
            tuple(corpora.split_words(row.kept)),
        )
        for row in rows
    )
    assert actual == Counter(expected_words(documents, length))
    assert corpora.conflicting_columns_preserved(rows)


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 0}])
def test_removed_words_match_brute_force_with_multiple_shards(
    spark, monkeypatch, options
):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_SHARD", 100_000)
    rng = random.Random(1)
    long_text = corpora.random_text(rng, 60_000)
    passage = corpora.random_text(rng, 60)
    edge_cases = [
        long_text,
        long_text[5000:9000],
        f"{passage} {passage}",
        "la " * 200,
        "la " * 50,
        "la " * 49,
    ]
    assert_matches_reference(
        spark,
        [*corpora.corpus_with_duplicates(1), *enumerate(edge_cases, 1000)],
        50,
        **options,
    )


@pytest.mark.parametrize("length", [1, 7])
def test_finds_all_short_duplicate_ngrams_in_random_text(spark, length):
    rng = random.Random(length)
    assert_matches_reference(
        spark,
        [(doc_id, corpora.random_text(rng, 40, vocabulary=3)) for doc_id in range(60)],
        length,
    )


def test_occurrences_are_aggregated_across_partitions(spark):
    one_task_per_file = {
        "spark.sql.shuffle.partitions": "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, one_task_per_file):
        assert_matches_reference(spark, corpora.corpus_with_duplicates(2), 50)


def test_remove_word_spans_preserves_remaining_whitespace(spark):
    docs_df = corpora.create_documents_df(
        spark, [(1, "a b c"), (2, "x\n\ny a\tb  c z\n"), (3, None)]
    )
    spans_df = substring_dedup.find_copied_passages(docs_df, 3)
    deduplicated_df = spans_df.select(
        "doc_id",
        substring_dedup.remove_word_spans(F.col("text"), F.col("copied_spans")),
    )
    assert dict(deduplicated_df.collect()) == {1: "a b c", 2: "x\n\ny z\n", 3: None}
