"""Derived input tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import alignment, backtest, labels, sentiment, signals
from tickertone.operators.bars import clean_bars
from tickertone.sources.schemas import BAR_KEY
from tickertone.sources.tables import load


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned daily bars."""
    return clean_bars(load(spark, data_dir, "price_bars"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned daily close prices."""
    return clean_bars(
        load(spark, data_dir, "price_bars").select(*BAR_KEY, "close_price")
    )


def labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete bars with their labels and indicators."""
    return labels.labelled_features(load(spark, data_dir, "price_bars"))


def scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw articles with class probabilities computed from their stored logits."""
    return sentiment.with_probabilities(load(spark, data_dir, "news_articles"))


def news_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment for each symbol and calendar day with news."""
    return sentiment.daily_sentiment(scored_articles(spark, data_dir))


def joined_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled bars joined with daily sentiment, limited to each symbol's overlapping date range."""
    return alignment.joined_days(
        alignment.align_days(labelled_bars(spark, data_dir), news_days(spark, data_dir))
    )


def model_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated model signals."""
    return signals.clean_signals(load(spark, data_dir, "model_signals"))


def priced_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that have a matching bar, joined with its close price."""
    return backtest.with_close(model_signals(spark, data_dir), closes(spark, data_dir))


def priced_signals_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``priced_signals`` joined with the daily sentiment score."""
    return signals.with_sentiment_score(
        priced_signals(spark, data_dir), news_days(spark, data_dir)
    )


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backtest ledger for each symbol and model."""
    return backtest.build_ledger(priced_signals(spark, data_dir))
