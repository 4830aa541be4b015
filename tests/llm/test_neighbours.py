from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tickertone.llm import neighbours


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    return spark.createDataFrame(
        pa.table(
            {
                "vec_id": pa.array(ids, pa.int64()),
                "embedding": pa.array(vectors, pa.list_(pa.float64())),
            }
        )
    ).coalesce(2)


def search(vectors_df, queries_df, **options):
    matches_by_query = defaultdict(list)
    for row in (
        neighbours.nearest_neighbours(vectors_df, queries_df, **options)
        .sort("rank")
        .collect()
    ):
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array([[1, 1], [1, -1]])
    expected = np.kron(np.kron(matrix, matrix), matrix) / np.sqrt(8)
    assert neighbours._hadamard_transform(np.eye(8)) == pytest.approx(expected)


@pytest.mark.parametrize("bucket_size", [256, 1])
def test_recall_against_brute_force_on_random_vectors(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(neighbours, "_VECTORS_PER_BUCKET", bucket_size)
    matrix = np.random.default_rng(1).normal(size=(5000, 48))
    vectors_df = create_embeddings_df(spark, enumerate(matrix))
    matches_by_query = search(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), sample_queries=100
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id, matches in matches_by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        assert [score for _, score in matches] == pytest.approx(
            [cosines[vec_id] for vec_id, _ in matches], abs=1e-12
        )
        hits += len({vec_id for vec_id, _ in matches} & set(np.argsort(-cosines)[1:6]))
    assert len(matches_by_query) == 500 and hits >= 0.9 * 5 * 500


def test_result_is_independent_of_tables_per_pass(spark, monkeypatch):
    vectors_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(1500, 32)))
    )
    results = []
    for bytes_per_pass in (0, 1 << 30):
        monkeypatch.setattr(neighbours, "_BYTES_PER_PASS", bytes_per_pass)
        results.append(
            search(
                vectors_df, vectors_df.filter("vec_id % 10 = 0"), tables=5, recall=0.7
            )
        )
    assert len(results[0]) == 150 and results[0] == results[1]


def test_breaks_ties_by_id_and_finds_all_neighbours_in_skewed_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 100)
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=16) + 1e-3 * rng.normal(size=(300, 16))
    matrix = np.vstack(
        [
            np.tile(rng.normal(size=16), (300, 1)),
            dense_cluster,
            rng.normal(size=(300, 16)),
        ]
    )
    vectors_df = create_embeddings_df(spark, enumerate(matrix))
    matches_by_query = search(vectors_df, vectors_df.filter("vec_id < 600"))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id, matches in matches_by_query.items():
        expected = (
            [i for i in range(6) if i != query_id][:5]
            if query_id < 300
            else np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
        )
        assert [vec_id for vec_id, _ in matches] == list(expected)


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        *[(1, [1e300, 1e300])] * 2,
        (2, [-1e-300]),
        (3, [0.0, 2.0]),
        (3, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = corpora.with_conflicting_columns(
        create_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    matches_by_query = search(vectors_df, vectors_df)
    assert set(matches_by_query) == {0, 1, 2, 3}
    assert matches_by_query[0] == [(1, pytest.approx(0.5**0.5)), (3, 0.0), (2, -1.0)]
