"""Incremental updates to the article and daily sentiment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import sentiment
from tickertone.operators.versions import union_batches, with_previous
from tickertone.sources import news_pages
from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tickertone.sources.schemas import (
    ARTICLE_KEY,
    HEADLINES,
    INT,
    LONG,
    NEWS_DAY_KEY,
    REJECTED_NEWS,
    SCORED_ARTICLES,
    TIMESTAMP,
    schema,
)
from tickertone.sources.tables import (
    append_idempotent,
    read_deliveries,
    create_local_dataframe,
)
from tickertone.sources.workspace import cached, materialize

# Seed articles have null page columns and nulls sort first, so a page version takes precedence on a fetched_at tie.
PAGE_VERSION_COLUMNS = ["fetched_at", "page_id", "item_index"]
CURRENT_ARTICLES = schema(
    HEADLINES, author_id=LONG, fetched_at=TIMESTAMP, page_id=LONG, item_index=INT
)
SCORED_VERSIONS = schema(
    SCORED_ARTICLES, fetched_at=TIMESTAMP, page_id=LONG, item_index=INT
)
# Bucket article tables by id to avoid skew, since one symbol can account for much of the news.
ARTICLE_KEY_COLUMNS = ["article_id", "symbol"]


def page_quarantine(spark: SparkSession, output: str) -> KeyedTable:
    """Return the quarantine table for pages and page articles that could not be merged."""
    return KeyedTable(
        spark,
        join_path(output, "quarantine/pages"),
        REJECTED_NEWS,
        ["page_id", "item_index"],
    )


def with_null_page_columns(articles: DataFrame) -> DataFrame:
    """Add null ``page_id`` and ``item_index`` columns so seed articles can be ordered against page versions."""
    return articles.withColumns(
        {"page_id": F.lit(None).cast(LONG), "item_index": F.lit(None).cast(INT)}
    )


def append_batches(
    articles: DataFrame | None,
    pages: DataFrame,
    batch_name: str,
    output: str,
    since: int = news_pages.SINCE,
    until: int = news_pages.UNTIL,
) -> DataFrame:
    """Append a named batch of pages to ``article_batches``, seeded from ``articles``, and return the table.

    Idempotent: the seed articles and each named batch are written only once.
    Rows are not deduplicated within or across batches.
    """
    if not batch_name:
        raise ValueError(
            "a batch needs a name, or a retry would append its articles twice"
        )
    location = join_path(output, "article_batches")
    common_columns = [*HEADLINES.names, "author_id"]
    seed = (
        create_local_dataframe(pages.sparkSession, [], CURRENT_ARTICLES)
        if articles is None
        else articles
    )
    incoming = news_pages.published_between(
        news_pages.unpack_pages(pages), since, until
    )
    combined = union_batches(
        {
            "store": seed.select(*common_columns, "fetched_at"),
            "pages": incoming.select(*common_columns, "page_id", "is_locked"),
        }
    )
    if articles is not None:
        append_idempotent(
            combined.filter(F.col("batch_name") == "store"), location, "store"
        )
    append_idempotent(
        combined.filter(F.col("batch_name") == "pages"), location, f"pages-{batch_name}"
    )
    return read_deliveries(pages.sparkSession, location)


def merge_pages(
    articles: DataFrame,
    pages: DataFrame,
    output: str,
    since: int = news_pages.SINCE,
    until: int = news_pages.UNTIL,
) -> DataFrame:
    """Upsert pages into ``current_articles``, seeded from ``articles``, and return all rows with ``change_kind``."""
    spark = articles.sparkSession
    table = KeyedTable(
        spark,
        join_path(output, "current_articles"),
        CURRENT_ARTICLES,
        ARTICLE_KEY_COLUMNS,
    )
    table.upsert_newer(
        with_null_page_columns(articles), PAGE_VERSION_COLUMNS, INITIAL_BATCH
    )
    previous_snapshot = table.read()
    with cached(news_pages.flag_missing_ids(news_pages.unpack_pages(pages))) as parsed:
        page_quarantine(spark, output).insert_absent(news_pages.filter_rejected(parsed))
        table.upsert_newer(
            news_pages.published_between(parsed, since, until), PAGE_VERSION_COLUMNS
        )
    previous = F.col("previous")
    change_kind = F.when(previous.isNull(), "inserted").when(
        previous != F.struct(*PAGE_VERSION_COLUMNS), "updated"
    )
    return with_previous(
        table.read(), previous_snapshot, ARTICLE_KEY, PAGE_VERSION_COLUMNS
    ).select(
        *ARTICLE_KEY,
        "published_at",
        "title",
        "comment_count",
        "author_id",
        "fetched_at",
        change_kind.otherwise("kept").alias("change_kind"),
    )


class DailyTotals:
    """Daily sentiment totals, maintained incrementally from changes to a keyed table of scored articles."""

    def __init__(self, articles: KeyedTable, location: str):
        totals_schema = sentiment.daily_totals(
            create_local_dataframe(articles.spark, [], articles.schema)
        ).schema
        self._articles = articles
        self.table = KeyedTable(articles.spark, location, totals_schema, NEWS_DAY_KEY)

    def catch_up(self) -> DataFrame:
        """Add articles written since the last call, subtract the versions they replace, and return their symbols.

        The article table's version is the batch name, so each change is applied exactly once even if a run is
        interrupted. A day is deleted when its last article moves to another date.
        """
        current_version = self._articles.version()
        applied_version = next(
            (
                version
                for version in range(current_version, 0, -1)
                if self.table.has_batch(str(version))
            ),
            0,
        )
        delta = materialize(
            sentiment.daily_totals_delta(
                *self._articles.changes_since(applied_version)
            ),
            "totals",
        )
        totals = sentiment.merge_daily_totals(
            delta, self.table.read(within=delta.select(NEWS_DAY_KEY))
        )
        self.table.upsert(
            totals, str(current_version), delete_when=F.col("article_count") == 0
        )
        return delta.select("symbol")

    def daily_sentiment(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return the counts, probabilities and score for each news day, optionally filtered to ``symbols``."""
        return sentiment.with_daily_score(self.table.read(symbols)).select(
            *NEWS_DAY_KEY, *sentiment.SCORE_COLUMNS
        )


def add_to_daily_sentiment(
    scored: DataFrame, batch_name: str, output: str
) -> DataFrame:
    """Merge a named batch of scored articles into ``daily_totals`` and return every day with its ``change_kind``.

    The table stores unrounded sums, so earlier articles are never reread and rounding errors
    do not accumulate. Reapplying a batch name is a no-op.
    """
    if not batch_name:
        raise ValueError(
            "a batch needs a name, or a retry would count its articles twice"
        )
    totals = sentiment.daily_totals(scored)
    table = KeyedTable(
        scored.sparkSession,
        join_path(output, "daily_totals"),
        totals.schema,
        NEWS_DAY_KEY,
    )
    previous_snapshot = table.read()
    with cached(totals):
        table.upsert(
            sentiment.merge_daily_totals(
                totals, table.read(within=totals.select(NEWS_DAY_KEY))
            ),
            batch_name,
        )
    old_scores = sentiment.with_daily_score(previous_snapshot)
    new_scores = sentiment.with_daily_score(table.read())
    article_count = F.col("article_count")
    previous_count = F.col("previous.article_count")
    change_kind = F.when(previous_count.isNull(), "inserted").when(
        article_count > previous_count, "updated"
    )
    return with_previous(
        new_scores, old_scores, NEWS_DAY_KEY, ["article_count", "sentiment_score"]
    ).select(
        *NEWS_DAY_KEY,
        article_count,
        "total_comments",
        "sentiment_score",
        previous_count.alias("previous_count"),
        F.col("previous.sentiment_score").alias("previous_score"),
        change_kind.otherwise("unchanged").alias("change_kind"),
    )
