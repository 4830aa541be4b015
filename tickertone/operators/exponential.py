"""Exponentially weighted statistics computed with window sums.

Spark has no recursive window function, but both statistics here reduce to a decayed sum,
``D[i] = sum over k <= i of decay**(t[i] - t[k]) * x[k]``, where ``t`` is a time index. Scaling each
term by ``decay**-t`` would make that one running sum, which overflows on long series. So the time
index is split into blocks and the scale resets in each. A row's sum is its block's running sum plus
the previous block's total; older terms have weights under ``e**-300``, far below double
precision. All windows are partitioned by the series keys, so this adds sorts but no shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.series import (
    BY_SYMBOL,
    Series,
    with_row_number,
    with_simple_return,
)

# Decrease in log weight over one block. Twice this must stay below the log of the largest double.
_LOG_DECAY_PER_BLOCK = 300


def decay_of(span: float) -> float:
    """Return the per-row decay factor for a span given in rows."""
    if span < 1:
        raise ValueError(f"span must be at least 1, got {span}")
    return 1.0 - 2.0 / (span + 1.0)


def _with_prior_decayed_sums(
    df: DataFrame,
    terms: Mapping[str, tuple[Column, int]],
    time_index: Column,
    decay: float,
    series: Series,
) -> DataFrame:
    """Add ``_block`` and each term's decayed sum over preceding rows. A term is a (value, decay exponent) pair."""
    block_size = math.floor(_LOG_DECAY_PER_BLOCK / -math.log(decay))
    block = F.floor(time_index / block_size)
    scale = F.col("_scale")
    zero = F.lit(0.0)
    current_block_window = series.by("_block").earlier
    previous_block_window = (
        Window.partitionBy(*series.keys).orderBy("_block").rangeBetween(-1, -1)
    )
    running_sums, decayed_sums = {}, {}
    for name, (value, power) in terms.items():
        term_scale = reduce(mul, [scale] * power)
        scaled_sum = F.sum(value * term_scale)
        running_sums[name] = F.coalesce(scaled_sum.over(current_block_window), zero)
        carryover = F.coalesce(scaled_sum.over(previous_block_window), zero) / (
            1 / decay
        ) ** (power * block_size)
        decayed_sums[name] = (F.col(name) + carryover) / term_scale
    # This order lets the second window reuse the first window's sort.
    return (
        df.withColumns(
            {
                "_block": block,
                "_scale": F.pow(F.lit(1 / decay), time_index - block * block_size),
            }
        )
        .withColumns(running_sums)
        .withColumns(decayed_sums)
        .drop("_scale")
    )


def with_ema(
    bars: DataFrame, name: str = "ema_20", span: float = 20, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add the exponential moving average of the close, seeded with the first close.

    The average is forward-filled over null closes. Its weight keeps decaying during the gap, so
    the next non-null close is weighted more heavily than usual.
    """
    close = F.col("close_price")
    decay = decay_of(span)
    if decay == 0:
        return bars.withColumn(name, series.filled(close))
    alpha = 1.0 - decay
    observed_row = F.when(close.isNotNull(), F.col("row_number"))
    gap = F.col("_gap")
    weighted_close = F.col("_share")
    total_weight = F.pow(F.lit(decay), gap) + alpha
    # After a gap, prior weights decay by ``decay**gap / total_weight``; advance the time index by the equivalent rows.
    time_step = F.when(gap > 1, gap - F.log(total_weight) / math.log(decay)).when(
        close.isNotNull(), 1.0
    )
    indexed_bars = (
        with_row_number(bars, series)
        .withColumn("_gap", observed_row - F.max(observed_row).over(series.earlier))
        .withColumns(
            {
                "_clock": F.sum(time_step).over(series.so_far),
                "_share": F.coalesce(close * alpha / total_weight, close, F.lit(0.0)),
            }
        )
    )
    return (
        _with_prior_decayed_sums(
            indexed_bars, {name: (weighted_close, 1)}, F.col("_clock"), decay, series
        )
        .withColumn(name, F.col(name) + weighted_close)
        .drop("_gap", "_clock", "_share", "_block")
    )


def with_ewm_volatility(
    bars: DataFrame, spans: Mapping[str, float], series: Series = BY_SYMBOL
) -> DataFrame:
    """Add the bias-corrected, exponentially weighted standard deviation of simple returns for each named span.

    The result is null until two returns exist and exactly 0 while all returns are equal. Once they
    have differed it stays above 0 however long the price remains flat, because a zero barrier would
    label a halted stock a buy.
    """
    simple_return = F.col("simple_return")
    unit_weight = F.when(simple_return.isNotNull(), 1.0)
    terms = {
        "_weight": (unit_weight, 1),
        "_sum": (simple_return, 1),
        "_squares": (simple_return * simple_return, 1),
        "_weight2": (unit_weight, 2),
    }
    weight, total, sum_squares, squared_weights = map(F.col, terms)
    # The current return, of weight 1, is added in expanded form. That is numerically stable when
    # earlier returns have near-zero weight, as they do after a long gap.
    numerator = (weight * sum_squares - total * total) + (
        sum_squares - simple_return * (total * 2.0 - simple_return * weight)
    )
    variance = F.try_divide(
        numerator, (weight * weight - squared_weights) + weight * 2.0
    )
    # Blocks increase with date, so this matches the series order and needs no extra sort.
    running_window = (
        Window.partitionBy(*series.keys)
        .orderBy("_block", series.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A row with a null return decays all weights equally, which leaves the variance unchanged.
    latest_variance = F.greatest(
        F.last(variance, ignorenulls=True).over(running_window),
        F.lit(sys.float_info.min),
    )
    has_varied = F.min(simple_return).over(running_window) < F.max(simple_return).over(
        running_window
    )
    stddev = F.when(has_varied, F.sqrt(latest_variance)).when(
        F.count(simple_return).over(running_window) >= 2, 0.0
    )
    df = with_simple_return(bars, series)
    for name, span in spans.items():
        if span <= 1:
            raise ValueError(f"a deviation needs a span above 1, got {span}")
        df = _with_prior_decayed_sums(
            df, terms, F.col("row_number"), decay_of(span), series
        ).withColumn(name, stddev)
    return df.drop("_block", *terms)
