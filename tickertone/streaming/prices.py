"""Streaming jobs for price bars and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_date
from tickertone.jobs.price_store import PriceHistory
from tickertone.operators import indicators, intraday
from tickertone.operators.bars import clean_bars
from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tickertone.sources.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    INDICATOR_COLUMNS,
    LONG,
    TEXT,
    schema,
)
from tickertone.streaming.runner import LiveTable, start_upsert_stream

LATEST_INDICATORS = schema(
    symbol=TEXT,
    bars=LONG,
    trade_date=DATE,
    close_price=DOUBLE,
    **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE),
)


def latest_indicators(
    bars: DataFrame, revisions: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Merge revisions into a price history seeded from ``bars`` and maintain the latest indicators per symbol."""
    spark = bars.sparkSession
    history = PriceHistory(spark, output_dir)
    table = KeyedTable(
        spark, join_path(output_dir, "live_indicators"), LATEST_INDICATORS, ["symbol"]
    )
    history.start_from(bars)
    table.upsert(indicators.latest_indicators(history.bars.read()), INITIAL_BATCH)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        revised_symbols = history.merge(batch_df)
        table.upsert(
            indicators.latest_indicators(history.bars.read(within=revised_symbols))
        )

    return start_upsert_stream(table, revisions, interval, process_batch)


def session_bars(
    intraday_bars: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Deduplicate incoming five-minute bars and aggregate them into daily bars.

    The stream is stateless. Five-minute bars are stored and re-aggregated for the days in each micro-batch.
    """
    spark = intraday_bars.sparkSession
    dated_df = intraday_bars.withColumn("trade_date", utc_date(F.col("bar_start")))
    key_columns = [*BAR_KEY, "bar_start"]
    intraday_table = KeyedTable(
        spark,
        join_path(output_dir, "live_intraday_bars"),
        dated_df.schema,
        key_columns,
        period_months=1,
    )
    table = KeyedTable(
        spark,
        join_path(output_dir, "live_session_bars"),
        intraday.session_bars(dated_df).schema,
        BAR_KEY,
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        intraday_table.upsert(clean_bars(batch_df, intraday.INTRADAY_KEY))
        table.upsert(
            intraday.session_bars(
                intraday_table.read(within=batch_df.select(BAR_KEY).distinct())
            )
        )

    return start_upsert_stream(table, dated_df, interval, process_batch)
