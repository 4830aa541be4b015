"""Streaming jobs, each run until it has processed all available input files in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sentiment import CLASSES
from tickertone.models.text_models import WordWeightModel
from tickertone.sources.schemas import ARTICLE_KEY
from tickertone.sources.tables import load, load_stream
from tickertone.sources.workspace import create_scratch_folder
from tickertone.streaming import news, prices, strategies


def stream_page_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles from incoming news pages and return the latest version of each."""
    model = WordWeightModel(load(spark, data_dir, "word_weights"))
    stream = news.scored_articles(
        load_stream(spark, data_dir, "news_pages"),
        model,
        create_scratch_folder(spark, "stream"),
    )
    return stream.final_rows().select(
        *ARTICLE_KEY,
        "page_id",
        "published_at",
        "title",
        "comment_count",
        *CLASSES,
        "sentiment_label",
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sentiment incrementally as articles arrive."""
    articles = load_stream(spark, data_dir, "news_articles")
    return news.daily_sentiment(
        articles, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one record per incoming article, tracking its edits and comment growth."""
    articles = load_stream(spark, data_dir, "news_articles")
    version_summary = news.article_versions(
        articles, create_scratch_folder(spark, "stream")
    ).final_rows()
    return version_summary.drop("first_title", "first_comment_count")


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate buy and sell alerts from the last six hours of each symbol's news."""
    articles = load_stream(spark, data_dir, "news_articles")
    return news.sentiment_alerts(
        articles, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of news coverage per symbol and report their sentiment."""
    articles = load_stream(spark, data_dir, "news_articles")
    return news.news_bursts(
        articles, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's latest indicators as new and corrected bars arrive."""
    bars = load(spark, data_dir, "price_bars")
    revisions = load_stream(spark, data_dir, "bar_revisions")
    return prices.latest_indicators(
        bars, revisions, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming five-minute bars into daily bars."""
    bars = load_stream(spark, data_dir, "intraday_bars")
    return prices.session_bars(
        bars, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_signal_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sentiment overrides from the news stream to the signal stream."""
    signals, articles = (
        load_stream(spark, data_dir, name)
        for name in ("model_signals", "news_articles")
    )
    return strategies.adjusted_signals(
        signals, articles, create_scratch_folder(spark, "stream")
    ).final_rows()


def stream_strategy_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each strategy's position, equity and drawdown as its signals arrive."""
    signals = load_stream(spark, data_dir, "model_signals")
    bars = load(spark, data_dir, "price_bars")
    return strategies.strategy_equity(
        signals, bars, create_scratch_folder(spark, "stream")
    ).final_rows()
