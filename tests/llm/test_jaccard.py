import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm import corpora
from tickertone.llm import jaccard, staging, tiles
from tickertone.llm.jaccard import Similarity


def shingles(text, width):
    words = corpora.split_words(corpora.lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left & right and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(similarity.threshold)
        ):
            yield i, j, len(left & right) / len(left | right)


def expected_groups(documents, similarity):
    groups = [{i} for i in range(len(documents))]
    for i, j, _ in brute_force_similar_pairs(
        [text for _, text in documents], similarity
    ):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    return [
        (
            doc_id,
            len(shingles(text, similarity.shingle_words)),
            min(
                (documents[i][0] for i in group if documents[i][0] is not None),
                default=None,
            ),
        )
        for (doc_id, text), group in zip(documents, groups, strict=True)
    ]


def assert_groups_match_reference(spark, documents, similarity):
    rows = jaccard.group_near_duplicates(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, documents)),
        similarity,
    )
    rows = rows.collect()
    actual = Counter((row.doc_id, row.n_shingles, row.component_id) for row in rows)
    assert actual == Counter(expected_groups(documents, similarity))
    assert corpora.conflicting_columns_preserved(rows)
    return len({row.component_id for row in rows})


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    long_text = corpora.random_text(rng, 60_000)
    documents = [
        *corpora.corpus_with_duplicates(1),
        (900, long_text),
        (901, corpora.apply_random_edits(rng, long_text, 300)),
    ]
    assert_groups_match_reference(spark, documents, Similarity(3, 0.9))


def test_groups_near_threshold_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    original = corpora.random_text(rng, 120)
    near_duplicates = [
        corpora.apply_random_edits(rng, original, rng.randrange(2, 6))
        for _ in range(300)
    ]
    assert_groups_match_reference(spark, list(enumerate(near_duplicates)), Similarity())


@pytest.mark.parametrize("similarity", [Similarity(1, 0.6), Similarity(1, 0.9)])
def test_finds_all_pairs_at_or_above_threshold_in_dense_sets(spark, similarity):
    rng = random.Random(3)
    texts = sorted(
        {
            corpora.random_text(rng, rng.randrange(1, 70), vocabulary=20)
            for _ in range(250)
        }
    )
    expected = set(brute_force_similar_pairs(texts, similarity))
    assert any(score == similarity.threshold for _, _, score in expected)
    actual = jaccard.similar_pairs(
        corpora.create_documents_df(spark, list(enumerate(texts))), similarity
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    row_counts = Counter()
    write_table = staging.Scratch.table

    def write_and_count(scratch, df, name, large_rows=False):
        table = write_table(scratch, df, name, large_rows)
        row_counts[name] += table.count() if name in ("candidates", "meetings") else 0
        return table

    monkeypatch.setattr(staging.Scratch, "table", write_and_count)
    rng = random.Random(4)
    original = corpora.random_text(rng, 150)
    documents = [
        (doc_id, corpora.apply_random_edits(rng, original, 1)) for doc_id in range(1500)
    ]
    grouped_df = jaccard.group_near_duplicates(
        corpora.create_documents_df(spark, documents)
    )
    assert grouped_df.agg(F.max("component_id")).first()[0] == 0
    assert row_counts["candidates"] < 5 * len(documents) and row_counts["meetings"] < 20


def test_tiling_groups_templated_pages_with_bounded_tasks_and_no_repeated_comparisons(
    spark, monkeypatch
):
    for name, value in {
        "TILE_TEXTS": 20,
        "TILE_PAIRS_PER_TASK": 10,
        "_TILE_PAIRS_PER_JOIN_KEY": 20,
    }.items():
        monkeypatch.setattr(tiles, name, value)
    comparisons, compare = [], tiles.compare_in_tiles

    def report_compared_pairs(left, right, links):
        pairs = {
            tuple(sorted(pair))
            for pair in itertools.product(left.text_ids, right.text_ids)
        }
        return *np.array(list(pairs)).T, np.full(
            len(pairs), TaskContext.get().partitionId()
        )

    def record_and_compare(index, members, report, schema):
        comparisons.extend(
            compare(
                index, members, report_compared_pairs, "one long, other long, task long"
            ).collect()
        )
        return compare(index, members, report, schema)

    monkeypatch.setattr(tiles, "compare_in_tiles", record_and_compare)
    rng = random.Random(6)
    template = corpora.random_text(rng, 450).split()
    edit_positions = [set(rng.sample(range(len(template)), 5)) for _ in range(300)]
    pages = [
        (
            doc_id,
            " ".join(
                f"own{doc_id}" if position in positions else word
                for position, word in enumerate(template)
            ),
        )
        for doc_id, positions in enumerate(edit_positions)
    ]
    num_components = assert_groups_match_reference(spark, pages, Similarity(3, 0.9))
    assert 1 < num_components < len(pages)
    assert max(Counter((row.one, row.other) for row in comparisons).values()) == 1
    pairs_per_task = Counter(row.task for row in comparisons)
    assert len(pairs_per_task) > 10 and max(pairs_per_task.values()) < 3 * 10 * 20**2


def test_deduplication_keeps_one_row_per_group(spark):
    documents = corpora.corpus_with_duplicates(5, originals=15)
    expected = {
        (doc_id, text)
        for (doc_id, text), (_, _, component) in zip(
            documents, expected_groups(documents, Similarity())
        )
        if doc_id == component
    }
    actual = jaccard.drop_near_duplicates(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, documents))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert corpora.conflicting_columns_preserved(actual)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0)
