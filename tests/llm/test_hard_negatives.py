import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm import corpora
from tickertone.llm import hard_negatives
from tickertone.llm.coordinate_buckets import AnchorVectors, LengthBucket
from tickertone.llm.hard_negatives import MiningConfig

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def expected_triples(rows, every, config):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e30 for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        scored = [
            (sum(map(int.__mul__, anchor, vector)), i, label)
            for i, vector, label in valid_rows
            if i != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            lower_bound, upper_bound = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and lower_bound <= 100 * row[0] <= upper_bound
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def assert_matches_reference(spark, rows, every, config=MiningConfig()):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    df = corpora.with_conflicting_columns(spark.createDataFrame(table).coalesce(2))
    actual = hard_negatives.mine_hard_negatives(
        df, df.filter(f"vec_id % {every} = 0"), config
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_triples(rows, every, config))
    return actual


def test_triples_match_brute_force_on_clusters_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 8))[rng.integers(6, size=3000)]
    vectors = (centroids + 0.4 * rng.normal(size=centroids.shape)) * rng.lognormal(
        0, 0.7, (3000, 1)
    )
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, vec_id % 7 % 3)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan] * 8,
        [math.inf, 1.0],
        [-math.inf],
        [1e300] * 8,
    ]
    edge_case_vectors = [
        [],
        [0.0] * 8,
        [2.0, -1.0],
        [0.5] * 5000,
        [1e6 + 0.01] * 8,
        [-1e6] * 8,
    ]
    rows += [
        (-50 * index, vector, 1)
        for index, vector in enumerate(invalid_vectors + edge_case_vectors, 1)
    ]
    rows += [(None, [9.0] * 8, 0), (-5000, [9.0] * 8, None), rows[50], rows[51]]
    assert len(assert_matches_reference(spark, rows, 50)) > 2000


def test_handles_ties_zero_scores_and_inclusive_bounds_across_anchor_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK_BYTES", 150_000)
    rng = np.random.default_rng(2)
    rows = [
        (n, rng.integers(-3, 4, 3).astype(float).tolist(), int(rng.integers(60)))
        for n in range(200)
    ]
    triples = assert_matches_reference(
        spark,
        rows,
        2,
        MiningConfig(3, 50, lowest_percent=50, highest_percent=100, scale=1),
    )
    assert {
        row.negative_score / row.positive_score for row in triples if row.positive_score
    } >= {0.5, 1.0}
    assert any(row.positive_score == 0 for row in triples)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [
        (0, [2e9 + 1], 0),
        (1, [2e9 + 3], 0),
        *((n, [1e9 + n], 1) for n in range(2, 9)),
    ]
    assert len(assert_matches_reference(spark, rows, 100, MiningConfig(scale=1))) == 7


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0), (1, [1.0], 1)]])
def test_returns_no_triples_without_positives(spark, rows):
    assert assert_matches_reference(spark, rows, 100) == []


def get_candidates(anchors, vectors, thresholds):
    indices = np.arange(len(anchors))
    return LengthBucket(vectors).candidates(
        AnchorVectors(indices, pa.array(indices), anchors), indices, thresholds
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 6).flatmap(
        lambda dim: arrays(np.int64, (12, dim), elements=st.integers(-9, 9))
    )
)
def test_candidate_pruning_keeps_rows_at_or_above_threshold(vectors):
    scores = vectors @ vectors.T
    for thresholds in scores:
        assert get_candidates(vectors, vectors, thresholds)[
            scores >= thresholds[:, None]
        ].all()


def test_candidate_pruning_excludes_most_rows_at_high_threshold():
    vectors = np.random.default_rng(3).normal(size=(2000, 8))
    vectors = (256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    assert (
        get_candidates(vectors[:50], vectors, np.full(50, int(0.9 * 256**2))).mean()
        < 0.1
    )


def test_rejects_invalid_mining_config():
    with pytest.raises(ValueError):
        MiningConfig(lowest_percent=95)
