"""Test the corpus queries against a full sample dataset and against empty tables."""

import hashlib
import inspect
import os
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_lm_scoring import ExactModel
from tests.llm.test_packing import (
    expected_documents,
    get_packing_layout,
    needs_vocabulary,
    naive_best_fit,
    unpack_sequences,
)
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import COUNTS, expected_counts
from tests.llm.test_suffix_dedup import expected_spans
from tests.support import assert_same_rows
from tickertone.llm import bpe, packing, queries

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]
TOKENIZER_QUERIES = (queries.token_digests, queries.packed_sequences)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def documents(folder) -> pa.Table:
    return pq.read_table(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.copied_passages,
        queries.archived_pages,
        queries.ranked_documents,
    ],
)
def test_query_matches_equivalent_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = connection.sql(queries.equivalent_sql(query)).to_arrow_table()
    actual_df = query(spark, folder)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@needs_vocabulary
def test_packed_sequences_preserve_tokens_and_match_naive_best_fit(
    spark, folder, texts
):
    sequences = queries.packed_sequences(spark, folder).collect()
    documents = expected_documents(texts.items())
    assert unpack_sequences(sequences) == documents
    sizes = [
        min(len(ids) - start, 8192)
        for _, ids in documents
        for start in range(0, len(ids), 8192)
    ]
    assert get_packing_layout(sequences) == naive_best_fit(
        sizes, {n: packing.training_cost(n) for n in packing.SEQUENCE_LENGTHS}
    )
    assert sum(sizes) > 0.98 * sum(row.capacity for row in sequences)


def test_identifies_languages_of_held_out_documents(spark, folder, documents):
    predictions = (
        queries.document_languages(spark, folder)
        .toPandas()
        .merge(documents.to_pandas())
    )
    assert list(predictions.held_out) == [
        fold(doc_id, 4) == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.95


def test_quality_counts_match_brute_force(spark, folder, texts):
    quality_df = queries.document_quality(spark, folder)
    assert_same_rows(
        quality_df.select("doc_id", *COUNTS),
        [(i, *expected_counts(text)) for i, text in texts.items()],
    )


def test_repeated_bytes_match_brute_force(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    repeated_sizes = {
        doc_id: sizes[doc_id] - len(kept_bytes)
        for doc_id, _, kept_bytes in expected_spans(list(texts.items()), 300)
    }
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
            repeated_sizes[doc_id],
        )
        for doc_id, spans, kept_bytes in expected_spans(list(texts.items()), 400)
    ]
    rows = queries.repeated_bytes(spark, folder).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(
        0
        <= len(row.kept_text.encode()) - row.n_bytes + row.n_removed
        <= 6 * row.n_spans
        for row in rows
    )


def test_scores_match_exact_model_and_beat_unigram_baseline_on_held_out_texts(
    spark, folder, texts
):
    model = ExactModel([text for doc_id, text in texts.items() if fold(doc_id, 10)])
    train_tokens = sum(model.words.values())
    scored_df = queries.language_model_scores(spark, folder)
    assert_same_rows(
        scored_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (doc_id, fold(doc_id, 10) == 0, train_tokens, *model.score(text)[:3])
            for doc_id, text in texts.items()
        ],
    )
    results = scored_df.toPandas()
    exact_scores = results.doc_id.map(lambda doc_id: model.score(texts[doc_id])[3])
    # A single Bloom filter false positive can noticeably skew the score of a text that repeats that n-gram often.
    relative_error = (results.score / exact_scores - 1).abs()
    assert (
        relative_error.median() < 0.002
        and relative_error.quantile(0.98) < 0.02
        and relative_error.max() < 0.1
    )
    assert results.score[results.held_out].sum() == pytest.approx(
        exact_scores[results.held_out].sum(), rel=0.005
    )
    assert (
        results.score[results.held_out].sum()
        > results.base_score[results.held_out].sum()
    )


@needs_vocabulary
def test_token_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_plain_pii_spans_match_reference_and_extra_spans_are_valid_in_isolation(
    spark, folder, texts
):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        plain_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        serialized, detected_spans = ",".join(plain_spans), (
            row.spans.split(",") if row.spans else []
        )
        assert row[1:-1] == (
            *map(serialized.count, ("email", "ip", "card", "phone")),
            sha256(serialized.encode()),
        )
        assert [span for span in detected_spans if span in plain_spans] == plain_spans
        for kind, start, end in (span.split(":") for span in detected_spans):
            assert (kind, 0, int(end) - int(start)) in reference_spans(
                texts[row.doc_id][int(start) : int(end)]
            )


def test_embedding_neighbours_meet_recall_target(spark, folder):
    embeddings = (
        pq.read_table(f"{folder}/embeddings.parquet")
        .to_pandas()
        .set_index("vec_id")
        .embedding
    )
    unit_vectors = np.stack(embeddings) / np.linalg.norm(
        np.stack(embeddings), axis=1, keepdims=True
    )
    expected = {
        (query_id, neighbour_id)
        for query_id in embeddings.index[embeddings.index % 50 == 0]
        for neighbour_id in embeddings.index[
            np.argsort(-unit_vectors @ embeddings[query_id])[1:6]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, marks=[needs_vocabulary] * (query in TOKENIZER_QUERIES))
        for query in QUERIES
    ],
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, query):
    schemas = {
        "documents": {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", "lang", "source"], pa.string()),
        },
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for name, fields in schemas.items():
        pq.write_table(pa.schema(fields).empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
