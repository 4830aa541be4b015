import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tickertone.llm import impact_buckets, lexical_search, ragged
from tickertone.llm.lexical_search import Bm25


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", corpora.lower_ascii(text)
    )


def expected_ranking(documents, items, k, bm25):
    doc_stats = [
        (doc_id, counts, counts.total())
        for doc_id, text in documents
        if (counts := Counter(terms(text)))
    ]
    doc_freqs = Counter(term for _, counts, _ in doc_stats for term in counts)
    total_terms = sum(n for *_, n in doc_stats)
    idf = {
        term: int(1000 * math.log((2 * len(doc_stats) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def score(query_terms, counts, length):
        length_norm = bm25.k1_tenths * (
            100
            - bm25.b_percent
            + bm25.b_percent * length * len(doc_stats) // total_terms
        )
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
            for t in query_terms & counts.keys()
        )

    for item_id, text in items:
        query_terms = set(terms(text))
        scored = sorted(
            (-score(query_terms, *stats), doc_id)
            for doc_id, *stats in doc_stats
            if doc_id is not None
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        )


def assert_matches_reference(spark, documents, items, k, bm25=Bm25()):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    )
    queries_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, items).toDF("item_id", "text")
    )
    rows = lexical_search.search_documents(docs_df, queries_df, k, bm25).collect()
    assert Counter(map(tuple, rows)) == Counter(
        expected_ranking(documents, items, k, bm25)
    )


def zipf_text(rng, length):
    return " ".join(f"W{int(rng.paretovariate(0.35))}" for _ in range(length))


def test_ranking_matches_brute_force_with_duplicates_long_texts_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [zipf_text(rng, rng.choice([3, 20, 200])) for _ in range(2000)]
    texts += [texts[0]] * 1000 + [
        zipf_text(rng, 100_000),
        "w1 " * 50_000,
        "it's x_y, É-é 3.14 a\x7fb",
    ]
    edge_cases = corpora.edge_case_documents(rng)
    query_texts = [
        *(zipf_text(rng, rng.randrange(1, 40)) for _ in range(40)),
        texts[0],
        *texts[-3:],
        "absent",
    ]
    assert_matches_reference(
        spark,
        [*enumerate(rng.sample(texts, len(texts))), *edge_cases],
        [*enumerate(query_texts), *edge_cases],
        50,
    )


@pytest.mark.parametrize("bm25", [Bm25(0, 0), Bm25(12, 100)])
def test_handles_ties_and_custom_bm25_parameters_across_query_blocks(
    spark, monkeypatch, bm25
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 800)
    rng = random.Random(2)
    texts = [
        f"all {corpora.random_text(rng, rng.randrange(6), vocabulary=12)}"
        for _ in range(1500)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), [*enumerate(texts[:20]), (20, "all")], 3, bm25
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "word")]), ([(1, "word")], [(1, None), (2, "?!")])],
)
def test_returns_no_results_without_terms(spark, documents, items):
    assert_matches_reference(spark, documents, items, 5)


def test_bounds_prune_buckets_and_candidates_without_changing_top_k():
    rng = np.random.default_rng(3)
    impacts = (rng.random((20_000, 40)) < 0.2) * rng.integers(1, 100, (20_000, 40))
    impacts *= rng.lognormal(3, 1, (len(impacts), 1)).astype(int) + 1
    impacts = impacts[np.argsort(-np.linalg.norm(impacts, axis=1))]
    weights = (rng.random((30, 40)) < 0.3) * rng.integers(1, 9000, (30, 40))

    def to_csr(matrix):
        return (
            ragged.lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
            np.nonzero(matrix)[1],
            matrix[matrix > 0],
        )

    offsets, *columns = to_csr(impacts)
    list_arrays = [pa.LargeListArray.from_arrays(offsets, column) for column in columns]
    batch = pa.record_batch(
        [np.arange(len(impacts)), np.linalg.norm(impacts, axis=1), *list_arrays],
        ["doc_id", "norm", "terms", "impacts"],
    )
    exact_scores = impact_buckets.NormBucket.exact_scores
    with mock.patch.object(
        impact_buckets.NormBucket,
        "exact_scores",
        autospec=True,
        side_effect=exact_scores,
    ) as spy:
        results = impact_buckets.search(
            impact_buckets.QueryVectors(*to_csr(weights)),
            np.ones(30),
            10,
            iter([batch]),
        )
    assert (
        results[1].reshape(30, 10)
        == np.argsort(-weights @ impacts.T, kind="stable")[:, :10]
    ).all()
    assert sum(len(call.args[0].ids) for call in spy.call_args_list) < len(impacts) / 3
    assert sum(len(call.args[2]) for call in spy.call_args_list) < 3 * results.shape[1]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
    with pytest.raises(ValueError):
        lexical_search.search_documents(
            corpora.create_documents_df(spark, []),
            corpora.create_documents_df(spark, []),
            k=0,
        )
