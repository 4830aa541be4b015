"""Tests for table maintenance jobs: quarantine rules, idempotency and order independence."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, expected_rows
from tickertone.jobs import news_store, price_store, team_exports
from tickertone.plans import inputs
from tickertone.sources.schemas import BAR_KEY, LABELLED_BARS
from tickertone.sources.tables import load


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: load(spark, str(awkward_dir), name)


def read_output(spark, path):
    return spark.read.parquet(str(path))


def test_ingest_lines_is_idempotent_and_order_independent(
    spark, table, awkward_dir, tmp_path
):
    lines_df = table("bar_lines")
    price_store.ingest_lines(lines_df.filter("line_id >= 8"), str(tmp_path))
    price_store.ingest_lines(lines_df, str(tmp_path))
    count_before_rerun = read_output(spark, tmp_path / "downloaded_bars").count()
    status_df = price_store.ingest_lines(lines_df, str(tmp_path))
    assert_same_rows(status_df, expected_rows(awkward_dir, "ingest_bar_files"))
    assert (
        read_output(spark, tmp_path / "downloaded_bars").count() == count_before_rerun
    )
    invalid_df = status_df.filter(F.col("line_status").startswith("bad")).join(
        lines_df, "line_id"
    )
    quarantined_df = read_output(spark, tmp_path / "quarantine/bar_lines").select(
        "line_id", "csv_line", "reason"
    )
    assert_same_rows(
        quarantined_df, invalid_df.select("line_id", "csv_line", "line_status")
    )


def test_merge_revisions_is_idempotent_and_order_independent(
    spark, table, awkward_dir, tmp_path
):
    bars_df = table("price_bars")
    revisions_df = table("bar_revisions")
    for batch_df in (
        revisions_df.filter("revision_id >= 15"),
        revisions_df.filter("revision_id < 15"),
        revisions_df,
    ):
        merged_df = price_store.merge_revisions(bars_df, batch_df, str(tmp_path))
    expected = expected_rows(awkward_dir, "upsert_bar_revisions").drop_columns(
        "change_kind"
    )
    assert_same_rows(
        merged_df.filter("change_kind = 'unchanged'").drop("change_kind"), expected
    )
    quarantined_df = price_store.PriceHistory(spark, str(tmp_path)).quarantine.read()
    assert_same_rows(
        quarantined_df.select("symbol", "trade_date", "reason"),
        [("PLAIN", None, "missing_date")],
    )


def test_refresh_labels_matches_full_recomputation(table, awkward_dir, tmp_path):
    merged_bars = expected_rows(awkward_dir, "upsert_bar_revisions")
    expected = expected_rows(
        awkward_dir, "labelled_features_job", price_bars=merged_bars
    )
    previous_rows = expected_rows(awkward_dir, "labelled_features_job").to_pylist()
    previous_labels = {
        (row["symbol"], row["trade_date"]): row["barrier_label"]
        for row in previous_rows
    }
    keys = [(row["symbol"], row["trade_date"]) for row in expected.to_pylist()]
    assert set(previous_labels) - set(keys) and set(keys) - set(previous_labels)

    result_df = price_store.refresh_labels(
        table("price_bars"), table("bar_revisions"), str(tmp_path)
    )
    assert_same_rows(result_df.select(LABELLED_BARS.names), expected)
    assert_same_rows(
        result_df.select(*BAR_KEY, "previous_label"),
        [(*key, previous_labels.get(key)) for key in keys],
    )
    rerun_df = price_store.refresh_labels(
        table("price_bars"), table("bar_revisions"), str(tmp_path)
    )
    assert_same_rows(
        rerun_df.select(LABELLED_BARS.names),
        result_df.select(LABELLED_BARS.names),
        tolerance=0,
    )


def test_merge_pages_is_idempotent(spark, table, awkward_dir, tmp_path):
    for _ in range(2):
        merged_df = news_store.merge_pages(
            table("news_articles"), table("news_pages"), str(tmp_path)
        )
    expected = expected_rows(awkward_dir, "upsert_news_articles").drop_columns(
        "change_kind"
    )
    assert_same_rows(
        merged_df.filter("change_kind = 'kept'").drop("change_kind"), expected
    )
    missing_id_rows = (
        news_store.page_quarantine(spark, str(tmp_path))
        .read()
        .filter("reason = 'missing_id'")
        .collect()
    )
    assert missing_id_rows and all(
        "publishOn" in row.raw_text for row in missing_id_rows
    )


def test_replayed_article_batch_is_not_double_counted(spark, awkward_dir, tmp_path):
    scored_df = inputs.scored_articles(spark, str(awkward_dir))
    is_even = F.col("article_id") % 2 == 0
    for batch_name, condition in [
        ("even", is_even),
        ("odd", ~is_even),
        ("odd", ~is_even),
    ]:
        daily_df = news_store.add_to_daily_sentiment(
            scored_df.filter(condition), batch_name, str(tmp_path)
        )
    columns = [
        "symbol",
        "publish_date",
        "article_count",
        "total_comments",
        "sentiment_score",
    ]
    expected = expected_rows(awkward_dir, "daily_sentiment").select(columns)
    assert_same_rows(
        daily_df.filter("change_kind = 'unchanged'").select(columns), expected
    )


def test_import_exports_quarantines_invalid_rows_with_failed_rules(
    spark, table, tmp_path
):
    imported_df = team_exports.import_exports(table("team_exports"), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/exports"))
    assert imported_df.count() + quarantined_df.count() == table("team_exports").count()
    assert (
        quarantined_df.filter("publish_date IS NULL").first().broken_rules
        == "day_type,publish_date"
    )
    assert (
        quarantined_df.filter("label_distribution = 'exit()'").first().broken_rules
        == "label_distribution"
    )


def test_append_batches_skips_replayed_batch_and_appends_new_batch(
    table, awkward_dir, tmp_path
):
    articles_df = table("news_articles")
    pages_df = table("news_pages")
    expected = expected_rows(awkward_dir, "union_news_batches")
    for _ in range(2):
        assert_same_rows(
            news_store.append_batches(
                articles_df, pages_df, "monday 9:00", str(tmp_path)
            ),
            expected,
        )
    result_df = news_store.append_batches(None, pages_df, "tuesday", str(tmp_path))
    batch_size = expected_rows(awkward_dir, "news_collection_job").num_rows
    assert_same_rows(
        result_df.groupBy("batch_name").count(),
        [("store", articles_df.count()), ("pages", 2 * batch_size)],
    )
