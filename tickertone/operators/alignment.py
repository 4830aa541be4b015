"""Align each symbol's price bars with its news by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_to_date,
    wall_clock_micros,
)
from tickertone.functions.numeric import sum_or_zero
from tickertone.functions.sentiment import day_type
from tickertone.operators import sentiment
from tickertone.session import repartition_by_size
from tickertone.sources.schemas import BAR_KEY, NEWS_DAY_KEY

EXCHANGE_ZONE = "America/New_York"
CLOSING_HOUR = 16

BOUND_COLUMNS = (
    "first_bar",
    "last_bar",
    "first_news",
    "last_news",
    "overlap_start",
    "overlap_end",
)

# Combined on-disk size of bars and articles per task: at most about 500,000 daily rows in Parquet.
_STORED_BYTES_PER_TASK = 8 << 20


def date_bounds(df: DataFrame, date_column: str) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` for each symbol."""
    return df.groupBy("symbol").agg(
        F.min(date_column).alias("first_date"), F.max(date_column).alias("last_date")
    )


def align_days(
    bars: DataFrame, daily_news: DataFrame, bounding: Column | None = None
) -> DataFrame:
    """Return one row per symbol and date in either input. Each input must be unique on that key.

    The output has the columns of both inputs, the ``has_bar`` and ``existing_news`` flags, and the symbol's
    date bounds. If ``bounding`` is given, only bars matching it count towards the bounds. Clipping, joining
    and reporting are then filters and aggregations of this table, so neither input is computed twice.

    A join on date would shuffle the wide bar rows out of their symbol partitions and back. Instead, the
    inputs are unioned and sorted within each symbol, so a bar reads same-day news from the previous row.
    The partition count scales with the combined input size, so more symbols mean more tasks, not larger sorts.
    """
    trade_date = F.col("trade_date")
    has_bar = F.col("has_bar")
    date_window = Window.partitionBy("symbol").orderBy(trade_date, has_bar)
    symbol_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bar_date = F.when(has_bar if bounding is None else has_bar & bounding, trade_date)
    news_date = F.when(~has_bar, trade_date)
    first_bar, last_bar, first_news, last_news = map(F.col, BOUND_COLUMNS[:4])
    has_overlap = (first_bar <= last_news) & (first_news <= last_bar)
    news = sentiment.key_by_trade_date(daily_news)
    has_same_day_news = (F.lag(trade_date).over(date_window) == trade_date).eqNullSafe(
        True
    )
    news_columns = {
        name: F.when(has_same_day_news, F.lag(name).over(date_window)).otherwise(
            F.col(name)
        )
        for name in news.drop(*BAR_KEY).columns
    }
    combined_df = bars.withColumn("has_bar", F.lit(True)).unionByName(
        news.withColumn("has_bar", F.lit(False)), allowMissingColumns=True
    )
    return (
        repartition_by_size(
            combined_df, "symbol", bytes_per_task=_STORED_BYTES_PER_TASK
        )
        .withColumns(
            {
                **news_columns,
                "existing_news": ~has_bar | has_same_day_news,
                "_precedes_bar": (
                    F.lead(trade_date).over(date_window) == trade_date
                ).eqNullSafe(True),
                "first_bar": F.min(bar_date).over(symbol_window),
                "last_bar": F.max(bar_date).over(symbol_window),
                "first_news": F.min(news_date).over(symbol_window),
                "last_news": F.max(news_date).over(symbol_window),
            }
        )
        .filter(~F.col("_precedes_bar"))
        .drop("_precedes_bar")
        .withColumns(
            {
                "overlap_start": F.when(has_overlap, F.greatest(first_bar, first_news)),
                "overlap_end": F.when(has_overlap, F.least(last_bar, last_news)),
            }
        )
    )


def in_overlap() -> Column:
    """Return a predicate for aligned rows within the date range covered by both bars and news."""
    return F.col("trade_date").between(F.col("overlap_start"), F.col("overlap_end"))


def clip_to_overlap(aligned_df: DataFrame) -> DataFrame:
    """Filter aligned rows to the inclusive date range covered by both bars and news."""
    return aligned_df.filter(in_overlap())


def joined_days(aligned_df: DataFrame) -> DataFrame:
    """Return each bar in the overlap with its same-day news. News on a day without a bar is dropped."""
    return (
        clip_to_overlap(aligned_df)
        .filter("has_bar")
        .fillna({"sentiment_score": 0.0})
        .withColumn("day_type", day_type(F.col("existing_news")))
        .drop("has_bar", *BOUND_COLUMNS)
    )


def overlap_report(aligned_df: DataFrame) -> DataFrame:
    """Report each symbol's date bounds before and after clipping, and its retained bar and article counts."""
    trade_date = F.col("trade_date")
    bar_in_overlap = in_overlap() & F.col("has_bar")
    news_in_overlap = in_overlap() & F.col("existing_news")
    return aligned_df.groupBy("symbol", *BOUND_COLUMNS).agg(
        F.count_if(bar_in_overlap).alias("bars_kept"),
        sum_or_zero(F.when(news_in_overlap, F.col("article_count"))).alias(
            "articles_kept"
        ),
        F.min(F.when(bar_in_overlap, trade_date)).alias("first_kept_bar"),
        F.max(F.when(bar_in_overlap, trade_date)).alias("last_kept_bar"),
        F.min(F.when(news_in_overlap, trade_date)).alias("first_kept_news"),
        F.max(F.when(news_in_overlap, trade_date)).alias("last_kept_news"),
    )


def daily_article_counts(articles: DataFrame) -> DataFrame:
    """Count articles, scored or not, per symbol and publish date as written in the source."""
    return (
        sentiment.filter_dated_articles(articles)
        .groupBy(NEWS_DAY_KEY)
        .agg(F.count("*").alias("article_count"))
    )


def news_coverage(labelled_bars: DataFrame, scored_articles: DataFrame) -> DataFrame:
    """Count each symbol's articles by join outcome: either joined or the reason they were dropped."""
    trade_date = F.col("trade_date")
    article_count = F.col("articles")
    usable_date = F.when(sentiment.has_sentiment(), F.col("publish_date"))
    daily_news = (
        sentiment.with_publish_date(scored_articles)
        .groupBy("symbol", usable_date.alias("publish_date"))
        .agg(F.count("*").alias("articles"))
    )
    join_outcome = (
        F.when(trade_date.isNull(), "unusable")
        .when(F.col("first_bar").isNull(), "no_prices")
        .when(~trade_date.between(F.col("first_bar"), F.col("last_bar")), "clipped")
        .when(F.col("has_bar"), "joined")
        .otherwise("no_bar")
    )
    return (
        align_days(labelled_bars.select(BAR_KEY), daily_news)
        .filter("existing_news")
        .groupBy("symbol", join_outcome.alias("fate"))
        .agg(F.sum(article_count).alias("articles"))
        .withColumn(
            "article_share",
            article_count / F.sum(article_count).over(Window.partitionBy("symbol")),
        )
    )


def news_by_session(
    scored_articles: DataFrame, bars: DataFrame, max_wait_hours: int = 168
) -> DataFrame:
    """Aggregate articles by their symbol's first session close after publication, within ``max_wait_hours``.

    Articles are pre-aggregated by their range of eligible closing dates. That leaves a few rows
    per symbol and day, which are matched to the next bar in a single window pass.
    """
    published_utc = F.col("published_utc")
    trade_date = F.col("trade_date")
    published_local_micros = wall_clock_micros(published_utc, EXCHANGE_ZONE)
    deadline = F.timestamp_micros(
        F.unix_micros(published_utc) + max_wait_hours * MICROS_PER_HOUR
    )
    close_offset_micros = CLOSING_HOUR * MICROS_PER_HOUR
    aggregated_news = (
        sentiment.filter_timestamped_articles(scored_articles)
        .groupBy(
            "symbol",
            micros_to_date(
                published_local_micros + (MICROS_PER_DAY - close_offset_micros)
            ).alias("trade_date"),
            micros_to_date(
                wall_clock_micros(deadline, EXCHANGE_ZONE) - close_offset_micros
            ).alias("last_chance"),
            micros_to_date(published_local_micros).alias("local_date"),
        )
        .agg(*sentiment.probability_sums())
    )
    sessions = bars.select(BAR_KEY).distinct().withColumn("session", trade_date)
    session = F.col("session")
    article_count = F.col("article_count")
    lookahead_window = Window.partitionBy("symbol").orderBy(trade_date.desc())
    return (
        aggregated_news.unionByName(sessions, allowMissingColumns=True)
        .withColumn("session", F.min(session).over(lookahead_window))
        .filter(session <= F.col("last_chance"))
        .groupBy("symbol", session)
        .agg(
            *sentiment.merged_probability_sums(),
            sum_or_zero(F.when(F.col("local_date") < session, article_count)).alias(
                "carried_count"
            ),
        )
        .select(
            "symbol",
            session.alias("trade_date"),
            article_count,
            "carried_count",
            sentiment.mean_sentiment_score().alias("session_score"),
        )
    )
