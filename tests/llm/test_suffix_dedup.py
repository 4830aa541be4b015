import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.support import session_settings
from tickertone.llm import anchors, staging, suffix_dedup


def expected_spans(documents, length):
    encoded = [(text or "").encode() for _, text in documents]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(documents, encoded, strict=True):
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), remaining_bytes


def assert_matches_reference(spark, documents, length):
    spans_df = suffix_dedup.find_repeated_bytes(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, documents)),
        length,
    )
    deduplicated_col = suffix_dedup.remove_byte_spans(
        F.coalesce("text", F.lit("")), F.col("repeated_spans")
    )
    rows = spans_df.withColumn("kept", deduplicated_col).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept))
        for row in rows
    )
    assert actual == Counter(expected_spans(documents, length))
    assert corpora.conflicting_columns_preserved(rows)


def test_spans_match_brute_force_on_duplicates_periodic_text_and_edge_cases(spark):
    rng = random.Random(1)
    passages = [corpora.random_text(rng, 100)[:length] for length in (399, 400, 401)]
    text_to_split = corpora.random_text(rng, 120)
    long_text = corpora.random_text(rng, 60_000)
    edge_cases = [
        *(
            f"{left}{passage}{right}"
            for passage in passages
            for left, right in ("()", "[]")
        ),
        f"<{passages[1][::-1]}|{passages[1][::-1]}>",
        *("a" * 400, "b" * 401, "xyz" * 700, "é" * 300 + "!"),
        *(text_to_split[:350], text_to_split[350:], text_to_split),
        *(long_text, long_text[70_000:71_000]),
    ]
    assert_matches_reference(
        spark, [*corpora.corpus_with_duplicates(1), *enumerate(edge_cases, 1000)], 400
    )


@pytest.mark.parametrize("length", [16, 45])
def test_ranks_are_consistent_across_small_batches_without_broadcast(
    spark, monkeypatch, length
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(length)
    blocks = [
        "".join(rng.choices("ab", k=rng.randrange(1, length // 2))) for _ in range(4)
    ]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(40))) for _ in range(60)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_matches_reference(spark, list(enumerate(texts)), length)


def test_shared_suffix_array_matches_brute_force_for_multiple_lengths(spark):
    rng = random.Random(2)
    lengths = {"short": 24, "middle": 31, "long": 90}
    source = "".join(rng.choices("abc", k=3000))

    def generate_fragment():
        start = rng.randrange(len(source))
        period = rng.randrange(1, 12)
        excerpt = source[start : start + rng.randrange(130)]
        return rng.choice(
            [excerpt, excerpt, excerpt[:period] * rng.randrange(700 // period)]
        )

    documents = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(5))))
        for doc_id in range(150)
    ]
    rows = (
        suffix_dedup.find_repeats_by_length(
            corpora.create_documents_df(spark, documents), lengths
        )
        .sort("doc_id")
        .collect()
    )
    for name, length in lengths.items():
        expected = [spans for _, spans, _ in expected_spans(documents, length)]
        assert [tuple(map(tuple, row[name])) for row in rows] == expected


def test_long_periodic_text_has_bounded_suffix_and_sort_counts(spark, monkeypatch):
    rank_row_counts = []
    original_table = staging.Scratch.table

    def spy_on_table(scratch, df, name, large_rows=False):
        staged_df = original_table(scratch, df, name, large_rows)
        rank_row_counts.extend([staged_df.count()] if name == "ranks" else [])
        return staged_df

    monkeypatch.setattr(staging.Scratch, "table", spy_on_table)
    documents = [
        (1, f"<{'=' * 3_000_000}>"),
        (2, f"({'=' * 400})"),
        (3, f"[{'=' * 399}]"),
        (4, "-+" * 500_000),
    ]
    rows = (
        suffix_dedup.find_repeated_bytes(corpora.create_documents_df(spark, documents))
        .drop("text")
        .collect()
    )
    spans = {row.doc_id: list(map(tuple, row.repeated_spans)) for row in rows}
    assert spans == {1: [(1, 3_000_001)], 2: [(1, 401)], 3: [], 4: [(0, 1_000_000)]}
    assert len(rank_row_counts) <= anchors.DOUBLINGS + 1 and max(rank_row_counts) < 5000


def test_removal_preserves_partially_matched_utf8_characters_and_unique_text(spark):
    shared = "0123456789" + "abcdefghij"
    # In UTF-8, the leading characters share their last byte and the trailing characters share their first byte.
    documents = [
        (1, f"é{shared}é"),
        (2, f"ĩ{shared}è"),
        (3, shared),
        (4, None),
        (5, "untouched \n"),
    ]
    deduplicated_df = suffix_dedup.remove_repeated_bytes(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, documents)),
        20,
    )
    rows = deduplicated_df.collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: "éé",
        2: "ĩè",
        3: "",
        4: None,
        5: "untouched \n",
    }
    assert deduplicated_df.columns == ["doc_id", "text", *corpora.CONFLICTING_COLUMNS]


def test_rejects_length_threshold_below_minimum(spark):
    with pytest.raises(ValueError):
        suffix_dedup.find_repeated_bytes(corpora.create_documents_df(spark, []), 8)
