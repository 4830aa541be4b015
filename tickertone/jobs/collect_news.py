"""Stage 2: flatten raw JSON news pages into a table of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources import news_pages
from tickertone.sources.csv_tables import store_csv, write_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import COLLECTED_ARTICLES
from tickertone.sources.workspace import cached

TABLE = "articles"
QUARANTINE = "quarantine/news"


def run(
    spark: SparkSession,
    pages_location: str,
    output: str,
    since: int = news_pages.SINCE,
    until: int = news_pages.UNTIL,
) -> DataFrame:
    """Write the articles published between ``since`` and ``until`` (epoch seconds) and return the stored table.

    Failed or malformed pages and articles without a parseable publish time are written to a
    quarantine table with their raw text and rejection reason.
    """
    with cached(
        news_pages.unpack_pages(news_pages.read_pages(spark, pages_location))
    ) as parsed:
        write_csv(news_pages.filter_rejected(parsed), join_path(output, QUARANTINE))
        articles = news_pages.published_between(parsed, since, until).select(
            COLLECTED_ARTICLES.names
        )
        return store_csv(articles, join_path(output, TABLE))
