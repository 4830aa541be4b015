"""Stage 4: join labelled bars and scored news into one row per symbol and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import alignment, audit, sentiment
from tickertone.operators.labels import labelled_features
from tickertone.session import run_concurrently
from tickertone.sources import schemas, stock_files
from tickertone.sources.csv_tables import store_csv, write_csv
from tickertone.sources.files import join_path
from tickertone.sources.tables import conform_to_schema, open_table
from tickertone.sources.workspace import cached

TABLE = "joined_days"
STOCK_FILES = "joined_files"
BOUNDS_REPORT = "reports/date_bounds"
AUDIT_REPORT = "reports/audit"


def read_labelled_bars(
    spark: SparkSession, location: str, symbol: str | None = None
) -> DataFrame:
    """Read the stage 1 table, or compute labels and indicators if the location contains raw bars."""
    df = open_table(spark, location, schemas.LABELLED_BARS, symbol)
    if {"barrier_label", *schemas.INDICATOR_COLUMNS} & set(df.columns):
        return conform_to_schema(df, schemas.LABELLED_BARS, location)
    return labelled_features(conform_to_schema(df, schemas.PRICE_BARS, location))


def read_scored_articles(
    spark: SparkSession, location: str, symbol: str | None = None
) -> DataFrame:
    """Read the stage 3 table, or derive scores from an article table with precomputed logits."""
    df = open_table(
        spark,
        location,
        schemas.schema(schemas.SCORED_ARTICLES, logits=schemas.LOGITS),
        symbol,
    )
    if "logits" in df.columns:
        required_schema = schemas.schema(schemas.HEADLINES, logits=schemas.LOGITS)
        df = sentiment.with_probabilities(
            conform_to_schema(df, required_schema, location)
        )
    return conform_to_schema(df, schemas.SCORED_ARTICLES, location)


def _read_aligned_days(
    spark: SparkSession, bars_location: str, news_location: str, symbol: str | None
) -> DataFrame:
    news_days = sentiment.daily_sentiment_with_description(
        read_scored_articles(spark, news_location, symbol)
    )
    return alignment.align_days(
        read_labelled_bars(spark, bars_location, symbol), news_days
    )


def run(
    spark: SparkSession,
    bars_location: str,
    news_location: str,
    output: str,
    symbol: str | None = None,
) -> DataFrame:
    """Write the joined table with its date bounds and audit reports, and return the stored table.

    ``symbol`` is used for files that do not specify one. Raises ``AuditError`` if the stored table fails a data
    quality check.
    """
    with cached(
        _read_aligned_days(spark, bars_location, news_location, symbol)
    ) as aligned:
        days = store_csv(
            alignment.joined_days(aligned).select(schemas.JOINED_DAYS.names),
            join_path(output, TABLE),
        )
        audit_results, _ = run_concurrently(
            spark,
            [
                lambda: store_csv(audit.audit(days), join_path(output, AUDIT_REPORT)),
                lambda: write_csv(
                    alignment.overlap_report(aligned), join_path(output, BOUNDS_REPORT)
                ),
            ],
        )
    audit.require_passed(audit_results)
    return days


def join_stock_files(
    spark: SparkSession,
    bars_location: str,
    news_location: str,
    output: str,
    symbol: str | None = None,
) -> DataFrame:
    """Write the joined days as one file per symbol in the single-stock layout, and return the stored rows."""
    days = alignment.joined_days(
        _read_aligned_days(spark, bars_location, news_location, symbol)
    )
    stock_files.write_joined_files(days, join_path(output, STOCK_FILES))
    return stock_files.read_joined_days(spark, join_path(output, STOCK_FILES))
