"""Risk metrics, confidence intervals and attribution for strategy returns."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import TOLERANCE, is_finite
from tickertone.functions.trading import (
    HOLD,
    RISK_FREE_RATE,
    TRADING_DAYS_PER_YEAR,
    daily_rate,
)
from tickertone.operators.backtest import series_sharpe
from tickertone.operators.series import BY_MODEL, Series
from tickertone.session import repartition_for_compute

# Resamples are drawn in chunks of about this many values so that they fit in the CPU cache.
_DRAWS_PER_CHUNK = 15_000


def value_at_risk(
    ledger: DataFrame,
    confidence_levels: Sequence[int] = (90, 95, 99),
    keys: Sequence[str] = ("model_name",),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute one-day historical VaR from net losses on days with an open position (rank error ``1 / accuracy``)."""
    net_return = F.col("strategy_returns_tc")
    losses = F.percentile_approx(
        0.0 - net_return,
        [confidence / 100 for confidence in confidence_levels],
        accuracy,
    )
    var_by_level = F.inline(
        F.arrays_zip(F.lit(list(confidence_levels)), "losses")
    ).alias("confidence", "value_at_risk")
    return (
        ledger.where((F.col("predicted_signal") != HOLD) & is_finite(net_return))
        .groupBy(*keys)
        .agg(F.count("*").alias("position_days"), losses.alias("losses"))
        .select("*", var_by_level)
        .select(*keys, "confidence", "position_days", "value_at_risk")
    )


def _make_sharpe_bootstrap(num_resamples: int, confidence_level: float):
    """Build a pandas UDF that computes a two-sided bootstrap Sharpe ratio interval from returns and a seed."""
    risk_free = daily_rate(RISK_FREE_RATE)
    annualization_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    tail_quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(returns: np.ndarray, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        days = len(returns)
        chunk_size = max(1, _DRAWS_PER_CHUNK // days)
        mean = returns.mean()
        centred = returns - mean
        sums = np.empty(num_resamples)
        sum_squares = np.empty(num_resamples)
        for start in range(0, num_resamples, chunk_size):
            samples = centred.take(
                rng.integers(days, size=(min(chunk_size, num_resamples - start), days))
            )
            sums[start : start + chunk_size] = samples.sum(axis=1)
            sum_squares[start : start + chunk_size] = np.einsum(
                "ij,ij->i", samples, samples
            )
        sum_sq_dev = sum_squares - sums * sums / days
        # Skip constant resamples: their variance is only rounding error, so the Sharpe ratio is undefined.
        has_variance = sum_sq_dev > sum_squares * 1e-12
        ratios = (mean + sums[has_variance] / days - risk_free) / np.sqrt(
            sum_sq_dev[has_variance] / (days - 1)
        )
        return np.quantile(ratios, tail_quantiles) * annualization_factor

    def compute_intervals(returns: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(compute_interval, returns, seeds.tolist())), dtype=object
        )

    return F.pandas_udf(compute_intervals, "array<double>")


def sharpe_intervals(
    ledger: DataFrame,
    num_resamples: int = 600,
    confidence_level: float = 0.95,
    min_trades: int = 20,
    seed: int = 42,
    series: Series = BY_MODEL,
) -> DataFrame:
    """Compute a percentile bootstrap interval for the Sharpe ratio of each series with enough non-zero returns.

    Each series is resampled as a single array with at most one value per calendar day. The seed is
    derived from the series keys, so results are independent of partitioning and of other series.
    """
    gross_return = F.col("strategy_returns")
    bounds = F.col("bounds")
    eligible_df = (
        ledger.groupBy(*series.keys)
        .agg(
            F.count("*").alias("trading_days"),
            series_sharpe().alias("sharpe_ratio"),
            F.count_if(gross_return != 0).alias("total_trades"),
            F.sort_array(F.collect_list(gross_return)).alias("daily_returns"),
        )
        .where(
            F.col("sharpe_ratio").isNotNull() & (F.col("total_trades") >= min_trades)
        )
    )
    bootstrap_udf = _make_sharpe_bootstrap(num_resamples, confidence_level)
    return (
        repartition_for_compute(eligible_df, *series.keys)
        .withColumn(
            "bounds",
            bootstrap_udf("daily_returns", F.xxhash64(F.lit(seed), *series.keys)),
        )
        .select(
            *series.keys,
            "trading_days",
            "sharpe_ratio",
            bounds[0].alias("sharpe_low"),
            bounds[1].alias("sharpe_high"),
        )
    )


def return_attribution(
    ledger: DataFrame, series: Series = BY_MODEL, risk_free_rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Decompose each series' net log return into average exposure, timing and costs, over days with a finite return.

    A constant short position in a falling stock counts as exposure, not timing. ``beta``, annualized ``alpha``
    and its standard error come from an OLS regression of the strategy's excess return on the stock's.
    They are null if there are fewer than three days or the stock's returns are constant.
    """
    x, y = (
        F.col(name) - daily_rate(risk_free_rate)
        for name in ("returns", "strategy_returns_tc")
    )
    days = F.count("*")
    slope = F.col("slope")
    intercept = F.col("intercept")
    # Compute residuals in a second pass so that rounding does not dominate the standard error of a near-perfect fit.
    fitted_df = ledger.where(is_finite(F.col("returns"))).withColumns(
        {
            "slope": F.regr_slope(y, x).over(series.whole),
            "intercept": F.regr_intercept(y, x).over(series.whole),
        }
    )
    residual_variance = F.try_divide(F.sum((y - intercept - slope * x) ** 2), days - 2)
    leverage = (1 + F.try_divide(F.avg(x) ** 2, F.var_pop(x))) / days
    has_valid_fit = (days >= 3) & (F.max("returns") - F.min("returns") > TOLERANCE)
    exposure_return = F.avg("predicted_signal") * F.sum("returns") + 0.0
    return fitted_df.groupBy(*series.keys).agg(
        days.alias("trading_days"),
        F.avg("predicted_signal").alias("net_exposure"),
        exposure_return.alias("exposure_log_return"),
        (F.sum("strategy_returns") - exposure_return).alias("timing_log_return"),
        F.sum(F.col("strategy_returns_tc") - F.col("strategy_returns")).alias(
            "cost_log_return"
        ),
        F.when(has_valid_fit, F.first(slope)).alias("beta"),
        F.when(has_valid_fit, F.first(intercept) * TRADING_DAYS_PER_YEAR).alias(
            "alpha"
        ),
        F.when(
            has_valid_fit, F.sqrt(residual_variance * leverage) * TRADING_DAYS_PER_YEAR
        ).alias("alpha_error"),
    )
