"""Cleaning and data quality checks for price bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import finite_or_null
from tickertone.operators.series import BY_SYMBOL
from tickertone.sources.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name in bars.columns
            if name in PRICE_COLUMNS
        }
    )


def clean_bars(bars: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Deduplicate bars and set non-finite prices to null. Duplicates are combined map-side, before any shuffle."""
    return with_finite_prices(bars.dropDuplicates(list(keys)))


def bar_quality(bars: DataFrame) -> DataFrame:
    """Compute data quality metrics for each symbol's raw bars.

    The trading calendar is every date on which any symbol has a bar. Numbering those dates lets a
    symbol's missing days be derived from its first and last date, avoiding a symbol-date cross join.
    """
    close = F.col("close_price")
    trade_date = F.col("trade_date")
    value_columns = [F.col(name) for name in BAR_VALUES]
    deduplicated_bars = (
        with_finite_prices(bars)
        .groupBy(BAR_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.first(close).alias("close_price"),
            F.first(F.greatest(*[column.isNull() for column in value_columns])).alias(
                "is_incomplete"
            ),
            F.first(F.col("high_price") < F.col("low_price")).alias("is_inverted"),
        )
    )
    row_number = F.col("position")
    run_start = F.max(F.when(F.col("continues_run"), None).otherwise(row_number)).over(
        BY_SYMBOL.so_far
    )
    symbol_metrics = (
        deduplicated_bars.withColumns(
            {
                "position": F.row_number().over(BY_SYMBOL.ordered),
                "continues_run": close == BY_SYMBOL.shifted(close, -1),
            }
        )
        .withColumn(
            "flat_run", F.when(close.isNull(), 0).otherwise(row_number - run_start + 1)
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.min(trade_date).alias("first_date"),
            F.max(trade_date).alias("last_date"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if("is_incomplete").alias("incomplete_bars"),
            F.count_if(close <= 0).alias("nonpositive_closes"),
            F.count_if("is_inverted").alias("inverted_ranges"),
            F.max("flat_run").cast("bigint").alias("longest_flat_run"),
        )
    )
    # Broadcast the calendar: it has only one row per date, and the join key is skewed as most symbols share a last date.
    calendar = F.broadcast(
        bars.select(trade_date)
        .distinct()
        .withColumn("session", F.row_number().over(Window.orderBy(trade_date)))
    )
    return (
        symbol_metrics.join(calendar.toDF("first_date", "first_session"), "first_date")
        .join(calendar.toDF("last_date", "last_session"), "last_date")
        .select(
            *symbol_metrics.columns[:-1],
            (F.col("last_session") - F.col("first_session") + 1 - F.col("bars")).alias(
                "missing_days"
            ),
            "longest_flat_run",
        )
    )
