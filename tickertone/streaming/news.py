"""Streaming jobs for news pages and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.jobs.news_store import (
    ARTICLE_KEY_COLUMNS,
    PAGE_VERSION_COLUMNS,
    SCORED_VERSIONS,
    page_quarantine,
)
from tickertone.models.text_models import TextModel, score_headlines
from tickertone.operators import news_flow, sentiment
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.sources import news_pages
from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.schemas import NEWS_DAY_KEY
from tickertone.sources.workspace import cached
from tickertone.streaming.runner import LiveTable, start_upsert_stream


def scored_articles(
    pages: DataFrame, model: TextModel, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Score and upsert the latest version of each article in the incoming pages. Stale versions are never scored."""
    spark = pages.sparkSession
    table = KeyedTable(
        spark,
        join_path(output_dir, "live_scored_articles"),
        SCORED_VERSIONS,
        ARTICLE_KEY_COLUMNS,
    )
    quarantine = page_quarantine(spark, output_dir)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            news_pages.flag_missing_ids(news_pages.unpack_pages(batch_df))
        ) as parsed_df:
            quarantine.insert_absent(news_pages.filter_rejected(parsed_df))
            table.upsert(
                score_headlines(
                    table.newer_than_stored(
                        news_pages.filter_accepted(parsed_df), PAGE_VERSION_COLUMNS
                    ),
                    model,
                )
            )

    return start_upsert_stream(table, pages, interval, process_batch)


def daily_sentiment(
    articles: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily sentiment per symbol. Streaming state holds a few sums per symbol and day."""
    daily_df = sentiment.daily_sentiment(sentiment.with_probabilities(articles))
    table = KeyedTable(
        articles.sparkSession,
        join_path(output_dir, "live_daily_sentiment"),
        daily_df.schema,
        NEWS_DAY_KEY,
    )
    return start_upsert_stream(table, daily_df, interval)


def article_versions(
    articles: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain one summary record per article across redeliveries and refetches.

    The stream is stateless. Each micro-batch is merged into the stored summaries, using its batch ID for idempotency.
    """
    output_schema = news_flow.summarize_article_versions(articles).schema
    table = KeyedTable(
        articles.sparkSession,
        join_path(output_dir, "live_article_versions"),
        output_schema,
        ARTICLE_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(
            news_flow.summarize_article_versions(
                batch_df, table.read(within=batch_df.select(ARTICLE_KEY_COLUMNS))
            ),
            batch_id,
        )

    return start_upsert_stream(table, articles, interval, process_batch)


def sentiment_alerts(
    articles: DataFrame,
    output_dir: str,
    interval: str | None = None,
    threshold: float = TRADING_THRESHOLD,
) -> LiveTable:
    """Maintain alerts for six-hour windows whose sentiment crosses the threshold, deleting any that stop qualifying."""
    windows_df = news_flow.sentiment_windows(
        sentiment.with_probabilities(articles), threshold=threshold
    )
    table = KeyedTable(
        articles.sparkSession,
        join_path(output_dir, "live_alerts"),
        windows_df.schema,
        ["symbol", "window_start"],
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            table.replace_groups(
                batch_df.select(table.keys), batch_df.filter(F.col("side").isNotNull())
            )

    return start_upsert_stream(table, windows_df, interval, process_batch)


def news_bursts(
    articles: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain news coverage bursts per symbol.

    Spark's session windows emit nothing without a watermark, so the stream maintains hourly
    aggregates and re-sessionizes them for the symbols in each micro-batch.
    """
    spark = articles.sparkSession
    slot_updates_df = news_flow.aggregate_coverage_slots(
        sentiment.with_probabilities(articles)
    )
    slots_table = KeyedTable(
        spark,
        join_path(output_dir, "live_coverage_slots"),
        slot_updates_df.schema,
        ["symbol", "slot"],
    )
    output_schema = news_flow.sessionize_bursts(slots_table.read()).schema
    table = KeyedTable(
        spark,
        join_path(output_dir, "live_bursts"),
        output_schema,
        ["symbol", "burst_start"],
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            slots_table.upsert(batch_df)
            symbols = batch_df.select("symbol").distinct()
            table.replace_groups(
                symbols, news_flow.sessionize_bursts(slots_table.read(within=symbols))
            )

    return start_upsert_stream(table, slot_updates_df, interval, process_batch)
