"""News sentiment and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sentiment import CLASSES
from tickertone.operators import alignment, news_stats, sentiment
from tickertone.plans import inputs
from tickertone.sources.schemas import NEWS_DAY_KEY
from tickertone.sources.tables import load


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publish date, UTC timestamp, class probabilities and label."""
    articles = sentiment.with_publish_timestamp(
        sentiment.with_publish_date(inputs.scored_articles(spark, data_dir))
    )
    return articles.select(
        "article_id",
        "symbol",
        "fetched_at",
        "publish_date",
        "published_utc",
        *CLASSES,
        "sentiment_label",
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, class probabilities and a score from -100 to 100 per symbol and calendar day."""
    return inputs.news_days(spark, data_dir)


def daily_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voted label, label counts, most probable class and score interpretation per symbol and day."""
    daily_df = sentiment.daily_sentiment_with_description(
        inputs.scored_articles(spark, data_dir)
    )
    return daily_df.select(*NEWS_DAY_KEY, *sentiment.DESCRIPTION_COLUMNS)


def overlap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's raw price and news date ranges, their overlap, and the bar and article counts within it."""
    counts = alignment.daily_article_counts(load(spark, data_dir, "news_articles"))
    report = alignment.overlap_report(
        alignment.align_days(inputs.closes(spark, data_dir), counts)
    )
    return report.select(
        "symbol", *alignment.BOUND_COLUMNS, "bars_kept", "articles_kept"
    )


def news_to_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news by the next session close, rolling weekend and after-hours news forward."""
    return alignment.news_by_session(
        inputs.scored_articles(spark, data_dir), load(spark, data_dir, "price_bars")
    )


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's articles in the joined table and report where the rest are dropped."""
    return alignment.news_coverage(
        inputs.labelled_bars(spark, data_dir), inputs.scored_articles(spark, data_dir)
    )


def news_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a symbol's news volume spikes relative to the preceding month."""
    return news_stats.detect_volume_spikes(load(spark, data_dir, "news_articles"))


def override_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most commented headlines for each day whose sentiment overrides a model."""
    return news_stats.override_headlines(inputs.scored_articles(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily scores per year to guide threshold selection."""
    return news_stats.score_quantiles(inputs.news_days(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of articles, authors and symbols per month, per year and overall."""
    return news_stats.estimate_distinct_coverage(load(spark, data_dir, "news_articles"))


def frequent_headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in positive, negative and neutral headlines."""
    return news_stats.frequent_words(inputs.scored_articles(spark, data_dir))
