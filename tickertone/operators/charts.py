"""Prepare data for price charts. Rendering is left to the user's plotting tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import nan_to_null
from tickertone.functions.trading import BUY, SELL, order_side
from tickertone.operators.indicators import with_moving_indicators
from tickertone.operators.joins import join_on_day
from tickertone.sources.schemas import BAR_KEY, SIGNAL_KEY

# Markers are drawn just below the day's low for a buy and just above its high for a sell.
BUY_MARKER_FACTOR = 0.99
SELL_MARKER_FACTOR = 1.01


def _direction() -> Column:
    is_down_day = nan_to_null(F.col("close_price")) < nan_to_null(F.col("open_price"))
    return F.when(is_down_day, "red").otherwise("green").alias("direction")


def _marker() -> list[Column]:
    signal = F.col("predicted_signal")
    buy_marker_price = F.col("low_price") * BUY_MARKER_FACTOR
    sell_marker_price = F.col("high_price") * SELL_MARKER_FACTOR
    marker_price = F.when(signal == BUY, buy_marker_price).when(
        signal == SELL, sell_marker_price
    )
    return [order_side(signal).alias("side"), marker_price.alias("marker_price")]


def bar_directions(bars: DataFrame) -> DataFrame:
    """Deduplicate raw bars and tag each bar's volume ``red`` if it closed below its open, else ``green``."""
    return bars.dropDuplicates(BAR_KEY).select(*BAR_KEY, "volume", _direction())


def signal_markers(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the chart marker price for each buy and sell signal from cleaned signals and bars."""
    return join_on_day(
        signals.filter(F.col("predicted_signal").isin(BUY, SELL)), bars
    ).select(*SIGNAL_KEY, *_marker())


def price_action(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each signal's OHLCV values, moving averages and marker. Averages include bars before the first signal."""
    chart_columns = [
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "sma_20",
        "sma_50",
        "volume",
    ]
    return join_on_day(signals, with_moving_indicators(bars)).select(
        *SIGNAL_KEY, *chart_columns, _direction(), *_marker()
    )
