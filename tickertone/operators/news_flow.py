"""Article versions, sliding sentiment windows and news bursts. The aggregations also support streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import MICROS_PER_MINUTE, time_bucket_index
from tickertone.functions.trading import HOLD, order_side, override_signal
from tickertone.operators import sentiment
from tickertone.operators.series import Series
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.sources.schemas import ARTICLE_KEY

BURST_GAP_MINUTES = 60

_SLOT_SERIES = Series(("symbol",), "slot")


def summarize_article_versions(
    articles: DataFrame, previous_summary: DataFrame | None = None
) -> DataFrame:
    """Return the delivery count, first and latest versions, and changes between them per symbol and article.

    If given, ``previous_summary`` is this function's output for earlier deliveries and is merged into the result.
    """
    fields = ["fetched_at", "title", "comment_count"]
    version = F.struct(fields)
    first = F.col("first")
    last = F.col("last")
    df = articles.select(
        *ARTICLE_KEY,
        F.lit(1).alias("deliveries"),
        version.alias("first"),
        version.alias("last"),
    )
    if previous_summary is not None:
        first_version = F.struct(
            [F.col(f"first_{name}").alias(name) for name in fields]
        )
        last_version = F.struct(
            F.col("last_fetched_at").alias("fetched_at"), "title", "comment_count"
        )
        df = df.union(
            previous_summary.select(
                *ARTICLE_KEY, "deliveries", first_version, last_version
            )
        )
    return (
        df.groupBy(ARTICLE_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min(first).alias("first"),
            F.max(last).alias("last"),
        )
        .select(
            *ARTICLE_KEY,
            "deliveries",
            first["fetched_at"].alias("first_fetched_at"),
            last["fetched_at"].alias("last_fetched_at"),
            "last.title",
            "last.comment_count",
            (~first["title"].eqNullSafe(last["title"])).alias("title_edited"),
            F.try_subtract(last["comment_count"], first["comment_count"]).alias(
                "comments_gained"
            ),
            first["title"].alias("first_title"),
            first["comment_count"].alias("first_comment_count"),
        )
    )


def sentiment_windows(
    scored: DataFrame,
    hours: int = 6,
    min_articles: int = 3,
    threshold: float = TRADING_THRESHOLD,
) -> DataFrame:
    """Compute sentiment over windows that slide by one hour, keeping those with at least ``min_articles``.

    ``side`` is ``buy`` for scores above ``threshold``, ``sell`` for scores below ``-threshold``, and null otherwise.
    """
    score = sentiment.mean_sentiment_score()
    return (
        sentiment.filter_timestamped_articles(scored)
        .groupBy("symbol", F.window("published_utc", f"{hours} hours", "1 hour"))
        .agg(*sentiment.probability_sums())
        .filter(F.col("article_count") >= min_articles)
        .select(
            "symbol",
            F.col("window.start").alias("window_start"),
            "article_count",
            score.alias("window_score"),
            order_side(
                override_signal(F.lit(HOLD), score, -threshold, threshold)
            ).alias("side"),
        )
    )


def aggregate_coverage_slots(
    scored: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate articles by symbol into fixed slots of ``gap_minutes``, so no slot spans two bursts."""
    published = F.col("published_utc")
    return (
        sentiment.filter_timestamped_articles(scored)
        .groupBy(
            "symbol",
            time_bucket_index(
                F.unix_micros(published), gap_minutes * MICROS_PER_MINUTE
            ).alias("slot"),
        )
        .agg(
            F.min(published).alias("earliest"),
            F.max(published).alias("latest"),
            F.count("*").alias("article_count"),
            *sentiment.label_counts(),
        )
    )


def sessionize_bursts(
    slots: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, min_articles: int = 3
) -> DataFrame:
    """Merge coverage slots into bursts, which end after more than ``gap_minutes`` without an article."""
    gap_micros = F.unix_micros("earliest") - F.unix_micros(
        _SLOT_SERIES.shifted(F.col("latest"), -1)
    )
    return (
        slots.withColumn("starts_burst", gap_micros > gap_minutes * MICROS_PER_MINUTE)
        .withColumn("burst", F.count_if("starts_burst").over(_SLOT_SERIES.so_far))
        .groupBy("symbol", "burst")
        .agg(
            F.min("earliest").alias("burst_start"),
            F.max("latest").alias("burst_end"),
            *[
                F.sum(name).alias(name)
                for name in ("article_count", "positive_count", "negative_count")
            ],
        )
        .filter(F.col("article_count") >= min_articles)
        .drop("burst")
    )
