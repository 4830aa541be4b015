"""Intraday news analysis on five-minute bars. Range joins are implemented as equi-joins on symbol and hour bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_bucket_index,
    utc_date,
)
from tickertone.functions.numeric import finite_or_null
from tickertone.functions.trading import HOLD, TRADING_COST, log_return, override_signal
from tickertone.operators import sentiment
from tickertone.operators.joins import join_skewed
from tickertone.operators.series import Series
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.operators.versions import earliest_per_key
from tickertone.sources.schemas import ARTICLE_KEY, BAR_KEY

BAR_MINUTES = 5
INTRADAY_KEY = ["symbol", "bar_start"]

_SESSION_SERIES = Series(tuple(BAR_KEY), "bar_end")


def _valid_quotes(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars with a positive close. ``bar_end`` is the close time in epoch microseconds."""
    bar_start = F.col("bar_start")
    return (
        bars.filter(finite_or_null(F.col("close_price")) > 0)
        .dropDuplicates(INTRADAY_KEY)
        .select(
            "symbol",
            utc_date(bar_start).alias("trade_date"),
            (F.unix_micros(bar_start) + BAR_MINUTES * MICROS_PER_MINUTE).alias(
                "bar_end"
            ),
            "close_price",
        )
    )


def _explode_hour_buckets(start: Column, end: Column) -> Column:
    """Generate one row per hour bucket overlapping a range given in epoch microseconds."""
    return F.explode(
        F.sequence(
            time_bucket_index(start, MICROS_PER_HOUR),
            time_bucket_index(end, MICROS_PER_HOUR),
        )
    )


def news_reactions(
    scored: DataFrame,
    bars: DataFrame,
    delays: Sequence[int] = (5, 30, 60),
    stale_minutes: int = 15,
) -> DataFrame:
    """Return the price when each article's first version was published and the return after each delay in minutes.

    The as-of price is the latest close less than ``stale_minutes`` old. Each hour bucket collects
    the small array of closes its articles may need, so a single join covers all delays.
    """
    max_age = stale_minutes * MICROS_PER_MINUTE
    bar_end = F.col("bar_end")
    published = F.unix_micros("published_utc")
    closes_by_hour = (
        _valid_quotes(bars)
        .withColumn(
            "hour",
            _explode_hour_buckets(
                bar_end - max(delays) * MICROS_PER_MINUTE, bar_end + max_age
            ),
        )
        .groupBy("symbol", "hour")
        .agg(F.collect_list(F.struct(bar_end, "close_price")).alias("closes"))
    )

    def price_as_of(time: Column) -> Column:
        recent = F.filter(
            "closes",
            lambda close: (close["bar_end"] <= time)
            & (close["bar_end"] > time - max_age),
        )
        return F.array_max(recent)["close_price"]

    article_cols = [*ARTICLE_KEY, "published_utc", "sentiment_label"]
    versions = sentiment.with_publish_timestamp(scored).select(
        *article_cols, "fetched_at"
    )
    articles = earliest_per_key(versions, ARTICLE_KEY, ["fetched_at"]).filter(
        published.isNotNull()
    )
    base = F.col("base_price")
    returns = {
        f"return_{delay}m": price_as_of(published + delay * MICROS_PER_MINUTE) / base
        - 1.0
        for delay in delays
    }
    articles_by_hour = articles.withColumn(
        "hour", time_bucket_index(published, MICROS_PER_HOUR)
    )
    return (
        join_skewed(articles_by_hour, closes_by_hour, ["symbol", "hour"])
        .withColumn("base_price", price_as_of(published))
        .filter(base.isNotNull())
        .withColumns(returns)
        .select(*article_cols, base, *returns)
    )


def sentiment_backtest(
    scored: DataFrame,
    bars: DataFrame,
    lookback_minutes: int = 60,
    threshold: float = TRADING_THRESHOLD,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Backtest trading each bar on news from the preceding ``lookback_minutes``, closing positions at session end.

    Articles are pre-aggregated by publication second, which bounds the news rows per hour bucket in the join.
    News too old to affect the first bar, usually the majority, is filtered out before the shuffle.
    """
    lookback = lookback_minutes * MICROS_PER_MINUTE
    bar_end = F.col("bar_end")
    close = F.col("close_price")
    published = F.col("published")
    signal = F.col("signal")
    first_bar_start = bars.agg(F.unix_micros(F.min("bar_start"))).scalar()
    news = (
        sentiment.filter_timestamped_articles(scored)
        .withColumn("published", F.unix_micros("published_utc"))
        .filter(published > first_bar_start - lookback)
        .groupBy(F.col("symbol").alias("news_symbol"), published)
        .agg(*sentiment.probability_sums())
    )
    join_condition = (
        (F.col("symbol") == F.col("news_symbol"))
        & (F.col("hour") == time_bucket_index(published, MICROS_PER_HOUR))
        & (published <= bar_end)
        & (published > bar_end - lookback)
    )
    next_close = F.col("next_close")
    strategy_return = F.when(
        signal != HOLD, signal * log_return(close, next_close)
    ).otherwise(0.0)
    sentiment_signal = override_signal(
        F.lit(HOLD), sentiment.mean_sentiment_score(), -threshold, threshold
    )
    return (
        _valid_quotes(bars)
        .withColumn("hour", _explode_hour_buckets(bar_end - lookback, bar_end))
        .join(news, join_condition, "left")
        .groupBy(*BAR_KEY, bar_end, close)
        .agg(*sentiment.merged_probability_sums())
        .withColumn("next_close", _SESSION_SERIES.shifted(close, 1))
        .withColumn(
            "signal", F.when(next_close.isNull(), HOLD).otherwise(sentiment_signal)
        )
        .withColumn(
            "is_trade", signal != F.lag(signal, 1, HOLD).over(_SESSION_SERIES.ordered)
        )
        .groupBy(BAR_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.count_if(signal != HOLD).alias("invested_bars"),
            F.count_if("is_trade").alias("trades"),
            F.sum(strategy_return).alias("gross_log_return"),
        )
        .withColumn(
            "net_log_return", F.col("gross_log_return") - F.col("trades") * cost
        )
    )


def session_bars(bars: DataFrame) -> DataFrame:
    """Aggregate cleaned intraday bars into daily OHLCV bars. Supports batch and streaming input."""
    bar_start = F.col("bar_start")
    open_price = F.col("open_price")
    close_price = F.col("close_price")
    return bars.groupBy("symbol", utc_date(bar_start).alias("trade_date")).agg(
        F.count("*").alias("bars"),
        F.min_by(open_price, F.when(open_price.isNotNull(), bar_start)).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by(close_price, F.when(close_price.isNotNull(), bar_start)).alias(
            "close_price"
        ),
        F.sum("volume").alias("volume"),
    )
