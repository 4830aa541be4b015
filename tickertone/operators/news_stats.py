"""News statistics: volume spikes, top headlines, score quantiles, coverage and word frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import format_month, format_year
from tickertone.functions.text import words
from tickertone.operators import sentiment
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.operators.versions import latest_per_key
from tickertone.sources.schemas import ARTICLE_KEY, NEWS_DAY_KEY


def detect_volume_spikes(
    articles: DataFrame, days: int = 30, factor: int = 4, min_articles: int = 5
) -> DataFrame:
    """Find days when a symbol's article count is at least ``factor`` times its mean over the preceding ``days``."""
    day = F.col("publish_date")
    count = F.col("articles")
    prior_count = F.col("prior_articles")
    date_window = Window.partitionBy("symbol").orderBy("day_number")
    return (
        sentiment.filter_dated_articles(articles)
        .groupBy(NEWS_DAY_KEY)
        .agg(F.count_distinct("article_id").alias("articles"))
        .withColumn("day_number", F.unix_date(day))
        .withColumns(
            {
                "prior_articles": F.coalesce(
                    F.sum(count).over(date_window.rangeBetween(-days, -1)), F.lit(0)
                ),
                "days_covered": F.datediff(day, F.min(day).over(date_window)),
            }
        )
        .filter(
            (count >= min_articles)
            & (count * days >= prior_count * factor)
            & (F.col("days_covered") >= days)
        )
        .select(
            *NEWS_DAY_KEY,
            count,
            prior_count,
            F.try_divide(count * days, prior_count).alias("spike_ratio"),
        )
    )


def override_headlines(
    scored: DataFrame, threshold: float = TRADING_THRESHOLD, top_n: int = 3
) -> DataFrame:
    """Return the most commented headlines matching the sentiment of days whose absolute score exceeds ``threshold``.

    The rank filter lets Spark keep only ``top_n`` rows per window partition in each task before the shuffle.
    """
    score = F.col("sentiment_score")
    keys = [*NEWS_DAY_KEY, "sentiment_label"]
    override_days = (
        sentiment.daily_sentiment(scored)
        .filter(F.abs(score) > threshold)
        .select(
            *NEWS_DAY_KEY,
            score,
            F.when(score > 0, "positive")
            .otherwise("negative")
            .alias("sentiment_label"),
        )
    )
    versions = sentiment.with_publish_date(scored).select(
        *keys, "article_id", "title", "comment_count", "fetched_at"
    )
    rank_window = Window.partitionBy(keys).orderBy(
        F.desc_nulls_last("comment_count"), "article_id"
    )
    return (
        latest_per_key(versions, ARTICLE_KEY, ["fetched_at"])
        .filter(F.col("sentiment_label") != "neutral")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(override_days, keys)
        .select(*NEWS_DAY_KEY, "place", score, "article_id", "title", "comment_count")
    )


def score_quantiles(
    news_days: DataFrame,
    percentiles: Sequence[int] = (5, 10, 25, 50, 75, 90, 95),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles of daily scores per year, with a relative rank error of ``1 / accuracy``."""
    scores = F.percentile_approx(
        "sentiment_score", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        news_days.groupBy(F.year("publish_date").alias("publish_year"))
        .agg(F.count("*").alias("news_days"), scores.alias("scores"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "scores")).alias(
                "percent_point", "score"
            ),
        )
        .select("publish_year", "percent_point", "news_days", "score")
    )


def estimate_distinct_coverage(
    articles: DataFrame, log_sketch_size: int = 14
) -> DataFrame:
    """Estimate distinct article, author and symbol counts per month, per year and overall.

    A single pass builds monthly theta sketches, which are unioned for the yearly and overall counts. A sketch
    is exact up to its size and accurate to about one percent beyond that, regardless of row order.
    """
    source_cols = {
        "articles": "article_id",
        "authors": "author_id",
        "symbols": "symbol",
    }
    month = F.col("month")
    return (
        sentiment.filter_dated_articles(articles)
        .groupBy(F.trunc("publish_date", "month").alias("month"))
        .agg(
            F.count("*").alias("article_rows"),
            *[
                F.theta_sketch_agg(source, log_sketch_size).alias(name)
                for name, source in source_cols.items()
            ],
        )
        .withColumn(
            "period_name",
            F.explode(F.array(format_month(month), format_year(month), F.lit("all"))),
        )
        .groupBy("period_name")
        .agg(
            F.sum("article_rows").alias("article_rows"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, log_sketch_size)).alias(
                    name
                )
                for name in source_cols
            ],
        )
    )


def frequent_words(scored: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return words that appear in at least ``min_percent`` of each label's headlines, with exact counts.

    A null sentinel is appended to each headline's words, so the same pass also counts the headlines per label.
    """
    word = F.col("word")
    count = F.col("count")
    total = F.col("label_titles")
    tokens = F.array_append(
        F.array_distinct(words(F.col("title"))), F.lit(None).cast("string")
    )
    counts = (
        scored.filter(sentiment.has_sentiment())
        .select("sentiment_label", F.explode(tokens).alias("word"))
        .groupBy("sentiment_label", word)
        .count()
    )
    totals = counts.groupBy("sentiment_label").agg(
        F.sum(F.when(word.isNull(), count)).alias("label_titles")
    )
    return (
        counts.join(F.broadcast(totals), "sentiment_label")
        .filter(F.when(word.isNotNull(), count * 100) >= total * min_percent)
        .select("sentiment_label", word, total, count.alias("word_titles"))
    )
