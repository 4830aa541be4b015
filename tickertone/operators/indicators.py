"""Rolling indicators of the close price. Windows are row-based and return null unless they are full."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.exponential import with_ema
from tickertone.operators.series import BY_SYMBOL, Series, with_simple_return


def _aggregate_full_window(
    agg_func: Callable[[Column], Column],
    value: Column,
    window_size: int,
    series: Series,
) -> Column:
    """Aggregate over full windows only. Nulls propagate as NaN, which avoids counting each window's values."""
    result = agg_func(F.coalesce(value, F.lit(math.nan))).over(
        series.last_rows(window_size)
    )
    return F.when(
        F.row_number().over(series.ordered) >= window_size, F.nanvl(result, F.lit(None))
    )


def moving_average(
    value: Column, window_size: int, series: Series = BY_SYMBOL
) -> Column:
    """Return the rolling mean over the last ``window_size`` rows."""
    return _aggregate_full_window(F.sum, value, window_size, series) / window_size


def moving_deviation(
    value: Column, window_size: int, series: Series = BY_SYMBOL
) -> Column:
    """Return the rolling sample standard deviation over the last ``window_size`` rows."""
    return _aggregate_full_window(F.stddev_samp, value, window_size, series)


def momentum(value: Column, periods: int, series: Series = BY_SYMBOL) -> Column:
    """Return the current value minus the value ``periods`` rows earlier."""
    return value - series.shifted(value, -periods)


def rsi(mean: Column, stddev: Column) -> Column:
    """Compute ``100 - 100 / (1 + mean / stddev)`` of returns: an unbounded drift-to-noise measure, not Wilder's RSI.

    Zero denominators are handled explicitly because Spark does not support IEEE 754 division by zero.
    """
    divisor = F.try_divide(mean, stddev) + 1.0
    return (
        F.when((stddev == 0) & (mean != 0), 100.0)
        .when(divisor == 0, -math.inf)
        .otherwise(100.0 - F.try_divide(F.lit(100.0), divisor))
    )


def with_moving_indicators(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add the five fixed-window indicators. ``volatility_20`` is computed on prices, not returns."""
    close = F.col("close_price")
    simple_return = F.col("simple_return")
    indicator_columns = {
        "sma_20": moving_average(close, 20, series),
        "sma_50": moving_average(close, 50, series),
        "volatility_20": moving_deviation(close, 20, series),
        "momentum_10": momentum(close, 10, series),
        "_drift": moving_average(simple_return, 14, series),
        "_noise": moving_deviation(simple_return, 14, series),
    }
    return (
        with_simple_return(bars, series)
        .withColumns(indicator_columns)
        .withColumn("rsi", rsi(F.col("_drift"), F.col("_noise")))
        .drop("_drift", "_noise")
    )


def with_indicators(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add the six indicators that the signal model uses to cleaned bars."""
    return with_ema(with_moving_indicators(bars, series), series=series)


def latest_indicators(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return the latest cleaned bar for each series, with its indicators and the series' row count as ``bars``."""
    row_number = F.col("row_number")
    bar_count = F.count("*").over(series.whole)
    numbered_bars = with_simple_return(bars, series).withColumns(
        {"bars": bar_count, "_is_latest": row_number == bar_count}
    )
    return (
        with_indicators(numbered_bars, series).filter("_is_latest").drop("_is_latest")
    )
