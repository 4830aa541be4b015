"""Test that operators with many dependent jobs return the same rows when tasks fail midway and are retried."""

from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm import corpora
from tickertone.llm import (
    batches,
    hard_negatives,
    jaccard,
    lexical_search,
    lm_scoring,
    queries,
    routing,
    staging,
    substring_dedup,
    suffix_dedup,
)


@pytest.fixture
def assert_recovers(monkeypatch, tmp_path_factory):
    """Compare a baseline run with one where the first task of every Python stage fails once after emitting rows."""
    failures_dir = tmp_path_factory.mktemp("failures")
    map_partitions = batches.map_partitions

    def map_partitions_with_failure(df, function, schema):
        def fail_first_attempt(partition):
            task_context = TaskContext.get()
            results = iter(function(partition))
            yield from islice(results, 1)
            if task_context.attemptNumber() == task_context.partitionId() == 0:
                (failures_dir / str(task_context.stageId())).touch()
                raise RuntimeError("lost on purpose")
            yield from results

        return map_partitions(df, fail_first_attempt, schema)

    def assert_matches_baseline(run, failed_stages):
        baseline = Counter(map(repr, run().collect()))
        monkeypatch.setattr(batches, "map_partitions", map_partitions_with_failure)
        assert baseline and Counter(map(repr, run().collect())) == baseline
        assert len(list(failures_dir.iterdir())) >= failed_stages

    return assert_matches_baseline


def relayed_scores(docs):
    return lm_scoring.score_texts(
        docs, lm_scoring.train_language_model(docs, lm_scoring.Smoothing(order=2)), 0
    )


def shuffled_passages(docs):
    return substring_dedup.find_copied_passages(docs, max_broadcast_bytes=0)


@pytest.mark.parametrize(
    "run",
    [
        jaccard.group_near_duplicates,
        suffix_dedup.find_repeated_bytes,
        relayed_scores,
        shuffled_passages,
    ],
)
def test_task_retries_do_not_change_results(spark, monkeypatch, assert_recovers, run):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(lm_scoring, "_TEXT_BYTES_PER_SHARD", 40_000)
    docs_df = corpora.create_documents_df(spark, corpora.corpus_with_duplicates(1))
    assert_recovers(lambda: run(docs_df), failed_stages=4)


def test_task_retries_do_not_double_count_documents_in_ranking(spark, assert_recovers):
    docs_df = corpora.create_documents_df(spark, corpora.corpus_with_duplicates(1))
    queries_df = docs_df.filter("doc_id < 5").withColumnRenamed("doc_id", "item_id")
    assert_recovers(
        lambda: lexical_search.search_documents(docs_df, queries_df, k=5),
        failed_stages=3,
    )


def test_task_retries_do_not_change_hard_negative_triplets(spark, assert_recovers):
    vectors = np.random.default_rng(1).normal(size=(200, 6)).tolist()
    labelled_rows = [
        (vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors)
    ]
    vectors_df = spark.createDataFrame(
        labelled_rows, "vec_id long, embedding array<float>, label int"
    )
    assert_recovers(
        lambda: hard_negatives.mine_hard_negatives(
            vectors_df, vectors_df.filter("vec_id < 5")
        ),
        failed_stages=2,
    )


def test_task_retries_do_not_drop_or_duplicate_archived_pages(
    spark, tmp_path, assert_recovers
):
    pages_df = spark.range(0, 60, 1, 2).selectExpr(
        "id AS page_id", "'about:blank' AS url", "string(id % 25) AS html"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_recovers(
        lambda: queries.archived_pages(spark, str(tmp_path)), failed_stages=2
    )
