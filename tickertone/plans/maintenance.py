"""Ingestion, upserts and incremental refreshes of stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs import news_store, price_store, team_exports
from tickertone.jobs.daily_update import DailyPipeline
from tickertone.jobs.model_switch import ModelSwitch, store_scored_news
from tickertone.models.text_models import WordWeightModel
from tickertone.plans import inputs
from tickertone.sources import news_pages
from tickertone.sources.csv_tables import store_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import BAR_KEY, INDICATOR_COLUMNS
from tickertone.sources.tables import landed_location, load
from tickertone.sources.workspace import create_scratch_folder

END_OF_COLLECTION = datetime.fromtimestamp(news_pages.UNTIL, UTC)


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded CSV lines and report each as loaded, superseded or invalid."""
    return price_store.ingest_lines(
        load(spark, data_dir, "bar_lines"), create_scratch_folder(spark, "ingest-bars")
    )


def upsert_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new bars, and return the price history with each bar's merge status."""
    bars, revisions = (
        load(spark, data_dir, name) for name in ("price_bars", "bar_revisions")
    )
    return price_store.merge_revisions(
        bars, revisions, create_scratch_folder(spark, "merge-revisions")
    )


def refresh_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh labels and indicators after bar revisions, keeping the previous labels for comparison."""
    bars, revisions = (
        load(spark, data_dir, name) for name in ("price_bars", "bar_revisions")
    )
    refreshed = price_store.refresh_labels(
        bars, revisions, create_scratch_folder(spark, "refresh-labels")
    )
    return refreshed.select(
        *BAR_KEY, "close_price", "barrier_label", "previous_label", *INDICATOR_COLUMNS
    )


def union_news_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and newly collected articles by column name."""
    articles, pages = (
        load(spark, data_dir, name) for name in ("news_articles", "news_pages")
    )
    return news_store.append_batches(
        articles, pages, "landed", create_scratch_folder(spark, "append-batches")
    )


def upsert_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles from the fetched pages and return the latest version per article and symbol."""
    articles, pages = (
        load(spark, data_dir, name) for name in ("news_articles", "news_pages")
    )
    return news_store.merge_pages(
        articles, pages, create_scratch_folder(spark, "merge-pages")
    )


def refresh_daily_sentiment(
    spark: SparkSession, data_dir: str, since: datetime = END_OF_COLLECTION
) -> DataFrame:
    """Update daily sentiment with articles fetched at or after ``since``, flagging the days that changed."""
    scored = inputs.scored_articles(spark, data_dir)
    is_new = F.col("fetched_at") >= since
    output_dir = create_scratch_folder(spark, "refresh-sentiment")
    news_store.add_to_daily_sentiment(scored.filter(~is_new), "earlier", output_dir)
    return news_store.add_to_daily_sentiment(
        scored.filter(is_new), since.isoformat(), output_dir
    )


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one update on the stored bars, articles and random forest, and return features and signals per complete bar."""
    pipeline = DailyPipeline(spark, create_scratch_folder(spark, "daily-update"))
    model = WordWeightModel(load(spark, data_dir, "word_weights"))
    pipeline.start_from(
        load(spark, data_dir, "price_bars"),
        load(spark, data_dir, "news_articles"),
        model,
    )
    daily_df = pipeline.apply(
        load(spark, data_dir, "bar_revisions"),
        load(spark, data_dir, "news_pages"),
        model,
    )
    features = [
        "close_price",
        "ema_20",
        "barrier_label",
        "article_count",
        "sentiment_score",
    ]
    return daily_df.select(*BAR_KEY, *features, "predicted_signal", "adjusted_signal")


def text_model_switch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily labels, scores and overrides after switching from stored logits to the word-weight model."""
    store_dir = create_scratch_folder(spark, "model-switch")
    store_scored_news(inputs.scored_articles(spark, data_dir), store_dir)
    return ModelSwitch(
        spark, store_dir, landed_location(data_dir, "word_weights")
    ).run()


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the articles, without logits, to CSV and read them back unchanged."""
    articles = load(spark, data_dir, "news_articles").drop("logits")
    return store_csv(
        articles, join_path(create_scratch_folder(spark, "csv-hand-over"), "articles")
    )


def import_team_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid rows from other teams' exports, cast to the expected types."""
    return team_exports.import_exports(
        load(spark, data_dir, "team_exports"),
        create_scratch_folder(spark, "import-exports"),
    )


def news_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages still missing from each news fetch."""
    return news_pages.pages_to_refetch(load(spark, data_dir, "news_pages"))
