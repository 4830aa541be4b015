"""Circular-shift permutation test for the significance of the best sentiment override.

Picking the best of several thresholds introduces selection bias, so the whole search is repeated for every
circular shift of the sentiment scores. Shifting preserves the frequency and clustering of strong sentiment
and breaks only its alignment with returns.

A row's gain depends only on the current and previous rows' overrides. The gain for a shift is therefore a
sum of circular cross-correlations, which the FFT computes for all shifts in ``O(n log n)`` time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import TOLERANCE, finite_or_null
from tickertone.functions.trading import BUY, SELL, TRADING_COST
from tickertone.operators.backtest import with_market_returns
from tickertone.operators.series import BY_MODEL, Series
from tickertone.operators.signals import SWEEP_THRESHOLDS


def _make_threshold_search(thresholds: Sequence[int], cost: float):
    """Build an Arrow UDF that maps a series' date-ordered rows to its best threshold and the best gain per shift."""
    threshold_grid = np.array(sorted(set(thresholds)))[:, None]
    tolerance = TOLERANCE

    def compute_gains(
        signals: np.ndarray, returns: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return gains by threshold and shift. Daily states are 0 for no override, 1 for sell and 2 for buy."""
        positions = np.stack(
            [signals, np.full_like(signals, SELL), np.full_like(signals, BUY)]
        )
        trades = positions != np.roll(positions, 1, axis=1)[:, None]
        trades[..., 0] = True
        net_returns = (positions * returns - cost * trades).reshape(9, -1)
        states = np.select([scores < -threshold_grid, scores > threshold_grid], [1, 2])
        transition_mask = (3 * np.roll(states, 1, axis=1) + states)[
            :, None
        ] == np.arange(9)[:, None]
        spectrum = (
            np.fft.rfft(transition_mask.astype(float))
            * np.fft.rfft(net_returns - net_returns[0]).conj()
        )
        return np.fft.irfft(spectrum.sum(axis=1), len(signals)) + 0.0

    def search(batch: pa.Array) -> pa.Array:
        matrices = [
            compute_gains(*(field.to_numpy() for field in days.values.flatten()[1:]))
            for days in batch
        ]
        best_thresholds = [
            threshold_grid[gains[:, 0] >= gains[:, 0].max() - tolerance].max()
            for gains in matrices
        ]
        best_gains = pa.array(
            [gains.max(axis=0) for gains in matrices], pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays(
            [pa.array(best_thresholds, pa.int32()), best_gains], ["threshold", "gains"]
        )

    return F.arrow_udf(search, "threshold int, gains array<double>")


def placebo_test(
    df: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    cost: float = TRADING_COST,
    series: Series = BY_MODEL,
) -> DataFrame:
    """Find the best override threshold and its p-value for each series of priced signals with a ``sentiment_score``.

    Gain is the net log return with the override minus that without it; infinite returns count as 0. Near ties
    resolve to the largest threshold. ``placebo_gain`` is the mean best gain over nonzero shifts. ``p_value`` is the
    fraction of all shifts, including zero, that gain at least as much as the unshifted scores. Each series is
    collected into a single array, whose size is bounded by the number of trading days.
    """
    values = [
        F.coalesce(finite_or_null(F.col(name)), F.lit(0.0)).alias(name)
        for name in ("returns", "sentiment_score")
    ]
    sorted_days = F.sort_array(
        F.collect_list(F.struct(series.order, "predicted_signal", *values))
    )
    gains = F.col("search.gains")
    day_count = F.col("trading_days")
    shifted_total = F.aggregate(
        F.slice(gains, 2, F.size(gains)), F.lit(0.0), lambda acc, gain: acc + gain
    )
    return (
        with_market_returns(df, series)
        .groupBy(*series.keys)
        .agg(F.count("*").alias("trading_days"), sorted_days.alias("days"))
        .withColumn("search", _make_threshold_search(thresholds, cost)("days"))
        .select(
            *series.keys,
            day_count,
            F.col("search.threshold").alias("best_threshold"),
            gains[0].alias("best_gain"),
            (shifted_total / (day_count - 1)).alias("placebo_gain"),
            F.size(F.filter(gains, lambda gain: gain >= gains[0] - TOLERANCE))
            .cast("long")
            .alias("shifts_as_good"),
        )
        .withColumn("p_value", F.col("shifts_as_good") / day_count)
    )
