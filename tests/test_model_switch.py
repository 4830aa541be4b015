"""Test that a text model switch resumes after an interruption and never modifies existing tables."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, command, expected_rows
from tickertone.jobs import model_switch
from tickertone.jobs.model_switch import ModelSwitch
from tickertone.sources.tables import store_parquet


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_interrupted_switch_is_incomplete_and_resumes_from_missing_chunk(
    spark, awkward_dir, tmp_path
):
    store = tmp_path / "store"
    weights = awkward_dir / "word_weights.parquet"
    assert (
        command(spark, "switch-text-model", "--store", store, "--model", weights) == 2
    )
    news_path = awkward_dir / "news_articles.parquet"
    assert (
        command(
            spark,
            "store-scored-news",
            "--news",
            news_path,
            "--store",
            store,
            "--chunks",
            3,
        )
        == 0
    )
    switch = ModelSwitch(spark, str(store), str(weights))

    def store_or_interrupt(df, path):
        if path.endswith("chunk=1"):
            raise KeyboardInterrupt
        return store_parquet(df, path)

    with mock.patch.object(
        model_switch, "store_parquet", store_or_interrupt
    ), pytest.raises(KeyboardInterrupt):
        switch.run()
    mtimes_before = get_parquet_mtimes(store)
    assert get_parquet_mtimes(store / "models") and not switch.is_finished()
    for reader in (switch.articles, switch.changes):
        with pytest.raises(FileNotFoundError):
            reader()

    assert (
        command(
            spark,
            "switch-text-model",
            "--store",
            store,
            "--model",
            weights,
            "--save-to",
            tmp_path / "out",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        expected_rows(awkward_dir, "text_model_switch_job"),
    )
    assert_same_rows(
        switch.articles().drop("previous_label"),
        expected_rows(awkward_dir, "headline_scoring_job"),
    )

    new_weights = pq.read_table(weights)[:1]
    pq.write_table(new_weights, tmp_path / "other.parquet")
    new_switch = ModelSwitch(spark, str(store), str(tmp_path / "other.parquet"))
    assert_same_rows(
        new_switch.run(),
        expected_rows(awkward_dir, "text_model_switch_job", word_weights=new_weights),
    )
    assert get_parquet_mtimes(store).items() > mtimes_before.items()
