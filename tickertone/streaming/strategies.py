"""Streaming jobs for model signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators import backtest, sentiment, signals
from tickertone.operators.bars import clean_bars
from tickertone.operators.series import BY_MODEL
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.schemas import (
    BAR_KEY,
    DOUBLE,
    MODEL_SIGNALS,
    SIGNAL_KEY,
    schema,
)
from tickertone.streaming.runner import LiveTable, start_upsert_stream

_PRICED_SIGNALS = schema(MODEL_SIGNALS, close_price=DOUBLE)


def adjusted_signals(
    model_signals: DataFrame,
    articles: DataFrame,
    output_dir: str,
    interval: str | None = None,
    threshold: float = TRADING_THRESHOLD,
) -> LiveTable:
    """Maintain signals with their same-day news sentiment overrides, regardless of arrival order.

    A stream-stream outer join would require a watermark, so the streams are unioned and aggregated
    by symbol and day instead. The state holds the sentiment sums and one entry per model.
    """
    news_df = sentiment.filter_dated_articles(
        sentiment.with_probabilities(articles).filter(sentiment.has_sentiment())
    )
    predictions_df = signals.filter_valid_signals(model_signals).select(
        *BAR_KEY, F.struct("model_name", "predicted_signal").alias("prediction")
    )
    daily_df = (
        sentiment.key_by_trade_date(news_df)
        .unionByName(predictions_df, allowMissingColumns=True)
        .groupBy(BAR_KEY)
        .agg(
            *sentiment.probability_sums(),
            F.collect_set("prediction").alias("predictions"),
        )
    )
    scored_df = (
        sentiment.with_daily_score(daily_df)
        .fillna({"sentiment_score": 0.0})
        .select("*", F.inline("predictions"))
    )
    adjusted_df = signals.with_override(scored_df, -threshold, threshold).select(
        *SIGNAL_KEY,
        "predicted_signal",
        "article_count",
        "sentiment_score",
        "adjusted_signal",
    )
    table = KeyedTable(
        articles.sparkSession,
        join_path(output_dir, "live_adjusted_signals"),
        adjusted_df.schema,
        SIGNAL_KEY,
    )
    return start_upsert_stream(table, adjusted_df, interval)


def strategy_equity(
    model_signals: DataFrame,
    bars: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the latest position, equity and drawdown per strategy.

    A late signal affects adjacent returns and trades and all subsequent equity peaks, so signals are
    stored with their close prices and used to recompute the strategies in each micro-batch.
    """
    spark = bars.sparkSession
    positions_table = KeyedTable(
        spark, join_path(output_dir, "live_positions"), _PRICED_SIGNALS, SIGNAL_KEY
    )

    def compute_performance(positions_df: DataFrame) -> DataFrame:
        return backtest.get_latest_performance(backtest.build_ledger(positions_df))

    table = KeyedTable(
        spark,
        join_path(output_dir, "live_equity"),
        compute_performance(positions_table.read()).schema,
        BY_MODEL.keys,
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        min_date, max_date = batch_df.agg(
            F.min("trade_date"), F.max("trade_date")
        ).first()
        prices_df = clean_bars(
            bars.filter(F.col("trade_date").between(F.lit(min_date), F.lit(max_date)))
        )
        positions_table.upsert(
            backtest.with_close(signals.clean_signals(batch_df), prices_df)
        )
        table.upsert(
            compute_performance(
                positions_table.read(within=batch_df.select(*BY_MODEL.keys).distinct())
            )
        )

    return start_upsert_stream(table, model_signals, interval, process_batch)
