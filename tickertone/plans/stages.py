"""The five pipeline stages from raw data to strategy returns, run individually or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import (
    all_stages,
    backtest_model,
    collect_news,
    join_sentiment,
    label_bars,
    score_news,
    team_exports,
)
from tickertone.plans import inputs
from tickertone.sources.tables import landed_location
from tickertone.sources.workspace import create_scratch_folder


def labelled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: compute barrier labels and six indicators for every complete daily bar."""
    return label_bars.run(
        spark,
        landed_location(data_dir, "price_bars"),
        create_scratch_folder(spark, "label-bars"),
    )


def news_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: flatten the raw news pages into a table of articles."""
    return collect_news.run(
        spark,
        landed_location(data_dir, "news_pages"),
        create_scratch_folder(spark, "collect-news"),
    )


def headline_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: score every headline using the word weights table in ``data_dir``."""
    articles_path, weights_path = (
        landed_location(data_dir, name) for name in ("news_articles", "word_weights")
    )
    return score_news.run(
        spark, articles_path, weights_path, create_scratch_folder(spark, "score-news")
    )


def ticker_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: join labelled bars to daily sentiment over the date range where prices and news overlap."""
    bars_path, articles_path = (
        landed_location(data_dir, name) for name in ("price_bars", "news_articles")
    )
    return join_sentiment.run(
        spark, bars_path, articles_path, create_scratch_folder(spark, "join-sentiment")
    )


def model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: build the random forest's test-period backtest ledger, with and without the sentiment override."""
    joined_df = inputs.joined_days(spark, data_dir)
    return backtest_model.train_and_backtest(
        joined_df, create_scratch_folder(spark, "backtest-model")
    ).select(
        "symbol",
        "strategy",
        "trade_date",
        "barrier_label",
        "close_price",
        "sentiment_score",
        "returns",
        "accum_buy_and_hold",
        "predicted_signal",
        "trades",
        "accum_strategy_returns",
        "accum_strategy_returns_tc",
        "drawdown",
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages, from bars and news pages to each symbol's strategy returns."""
    bars, pages, weights = (
        landed_location(data_dir, name)
        for name in ("price_bars", "news_pages", "word_weights")
    )
    return all_stages.run(
        spark, bars, pages, weights, create_scratch_folder(spark, "all-stages")
    )


def audit_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the nine data quality rules in the teams' exported tables."""
    return team_exports.audit_table(spark, landed_location(data_dir, "team_exports"))
