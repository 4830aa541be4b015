"""Analyses of the relationships between news and prices, and between symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import intraday, peers, studies
from tickertone.plans import inputs
from tickertone.sources.tables import load


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each symbol's sentiment leads or lags its price by up to five trading days."""
    return studies.lead_lag(
        inputs.closes(spark, data_dir), inputs.news_days(spark, data_dir)
    )


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market-adjusted returns around days with strongly positive or negative sentiment."""
    return studies.event_study(
        inputs.closes(spark, data_dir), inputs.news_days(spark, data_dir)
    )


def sentiment_ranked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return of going long each day's top sentiment tercile and short the bottom tercile."""
    return studies.ranked_returns(
        inputs.closes(spark, data_dir), inputs.news_days(spark, data_dir)
    )


def intraday_news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price move 5, 30 and 60 minutes after each headline."""
    return intraday.news_reactions(
        inputs.scored_articles(spark, data_dir), load(spark, data_dir, "intraday_bars")
    )


def intraday_sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading each five-minute bar on the preceding hour's news, and report results per session."""
    return intraday.sentiment_backtest(
        inputs.scored_articles(spark, data_dir), load(spark, data_dir, "intraday_bars")
    )


def co_mentioned_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs mentioned in the same articles and measure their price co-movement."""
    return peers.find_co_mentioned_pairs(
        load(spark, data_dir, "news_articles"), inputs.closes(spark, data_dir)
    )


def news_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the news co-mention graph."""
    return peers.find_peer_groups(load(spark, data_dir, "news_articles"))


def sentiment_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each symbol's monthly sentiment with that of its co-mentioned symbols."""
    pairs = peers.shared_articles(load(spark, data_dir, "news_articles"))
    return peers.sentiment_spillover(inputs.news_days(spark, data_dir), pairs)
