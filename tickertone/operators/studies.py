"""Studies of the relationship between news sentiment and returns. Each takes cleaned bars and daily sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import correlation, is_finite
from tickertone.operators.joins import join_on_day
from tickertone.operators.ranking import with_rank
from tickertone.operators.sentiment import key_by_trade_date
from tickertone.operators.series import (
    BY_SYMBOL,
    Series,
    with_forward_return,
    with_simple_return,
)
from tickertone.sources.schemas import BAR_KEY
from tickertone.sources.workspace import materialize


def _returns_around_news(
    bars: DataFrame, sentiment_df: DataFrame, bars_before: int, bars_after: int
) -> DataFrame:
    """Pair each non-null return with every nearby news day's score. ``row_offset`` counts bars since that day."""
    scores = key_by_trade_date(sentiment_df).select(*BAR_KEY, "sentiment_score")
    score = F.col("sentiment_score")
    row_number = F.col("row_number")
    news_event = F.when(
        score.isNotNull(), F.struct(row_number.alias("news_row"), score)
    )
    return (
        with_simple_return(join_on_day(bars, scores, "left"))
        .withColumn(
            "nearby",
            F.collect_list(news_event).over(
                BY_SYMBOL.ordered.rowsBetween(-bars_after, bars_before)
            ),
        )
        .filter(F.col("simple_return").isNotNull())
        .select(*BAR_KEY, "simple_return", row_number, F.inline("nearby"))
        .withColumn("row_offset", row_number - F.col("news_row"))
    )


def lead_lag(bars: DataFrame, sentiment_df: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlate each symbol's news-day scores with its returns up to ``max_lag`` bars earlier and later."""
    return (
        _returns_around_news(bars, sentiment_df, max_lag, max_lag)
        .groupBy("symbol", "row_offset")
        .agg(
            F.count("*").alias("pairs"),
            correlation(F.col("sentiment_score"), F.col("simple_return")).alias(
                "correlation"
            ),
        )
    )


def event_study(
    bars: DataFrame,
    sentiment_df: DataFrame,
    threshold: float = 40,
    bars_before: int = 5,
    bars_after: int = 10,
) -> DataFrame:
    """Compute mean abnormal (market-adjusted) returns around days whose absolute score exceeds ``threshold``.

    Event returns are pre-aggregated by date before the join with market returns, so a day on which
    every symbol has news does not become a hot key.
    """
    score = F.col("sentiment_score")
    daily_return = F.col("simple_return")
    event_count = F.col("event_count")
    market_df = (
        with_simple_return(bars)
        .groupBy("trade_date")
        .agg(F.avg(daily_return).alias("market_return"))
    )
    side = F.when(score > 0, "positive").otherwise("negative")
    abnormal = F.col("total_return") - event_count * F.col("market_return")
    by_offset = Series(("side",), "row_offset")
    return (
        _returns_around_news(
            bars, sentiment_df.filter(F.abs(score) > threshold), bars_before, bars_after
        )
        .groupBy(side.alias("side"), "row_offset", "trade_date")
        .agg(
            F.count("*").alias("event_count"), F.sum(daily_return).alias("total_return")
        )
        .join(market_df, "trade_date")
        .groupBy("side", "row_offset")
        .agg(
            F.sum(event_count).alias("event_count"),
            (F.sum(abnormal) / F.sum(event_count)).alias("mean_abnormal_return"),
        )
        .withColumn(
            "cumulative_abnormal_return",
            F.sum("mean_abnormal_return").over(by_offset.so_far),
        )
    )


def ranked_returns(
    bars: DataFrame, sentiment_df: DataFrame, num_quantiles: int = 3
) -> DataFrame:
    """Compute daily returns of a portfolio that is long the top sentiment quantile and short the bottom one."""
    forward_return = F.col("forward_log_return")
    rank = F.col("rank")
    group_size = F.col("group_size")
    candidates = (
        join_on_day(with_forward_return(bars), key_by_trade_date(sentiment_df))
        .filter(is_finite(forward_return))
        .select(
            *BAR_KEY, "sentiment_score", F.expm1(forward_return).alias("next_return")
        )
    )
    buckets = {"_band": F.floor(F.col("sentiment_score") / 10)}
    ranked_df = with_rank(
        materialize(candidates, "candidates"),
        ["trade_date"],
        buckets,
        ["sentiment_score", "symbol"],
    )
    leg_size = F.floor(group_size / num_quantiles)
    next_return = F.col("next_return")
    return (
        ranked_df.filter(group_size >= num_quantiles)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.avg(F.when(rank > group_size - leg_size, next_return)).alias(
                "top_return"
            ),
            F.avg(F.when(rank <= leg_size, next_return)).alias("bottom_return"),
        )
        .withColumn("spread", F.col("top_return") - F.col("bottom_return"))
        .withColumn(
            "cumulative_spread", F.sum("spread").over(Window.orderBy("trade_date"))
        )
    )
