"""Column expressions for trading signals, returns and risk metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numeric import finite_or_null, nan_to_null

SELL, HOLD, BUY = -1, 0, 1
SIGNALS = (SELL, HOLD, BUY)

# Backtest assumptions: trading days per year, annual risk-free rate, and cost per trade as a log return.
TRADING_DAYS_PER_YEAR = 252
RISK_FREE_RATE = 0.02
TRADING_COST = 0.001


def override_signal(
    signal: Column, score: Column, lower: Column | float, upper: Column | float
) -> Column:
    """Return ``SELL`` if ``score < lower``, ``BUY`` if ``score > upper``, otherwise the original signal.

    A missing score or threshold never triggers an override.
    """
    clean_score = nan_to_null(score)
    return (
        F.when(clean_score < lower, SELL)
        .when(clean_score > upper, BUY)
        .otherwise(signal)
    )


def position_side(signal: Column) -> Column:
    """Map a signal to ``long`` or ``short``, or null when there is no position."""
    return F.when(signal == BUY, "long").when(signal == SELL, "short")


def order_side(signal: Column) -> Column:
    """Map a signal to ``buy`` or ``sell``, or null for a hold."""
    return F.when(signal == BUY, "buy").when(signal == SELL, "sell")


def simple_return(start: Column, end: Column) -> Column:
    """Compute ``end / start - 1``, or null if the result is not finite."""
    return finite_or_null(F.try_divide(end, start) - 1.0)


def log_return(start: Column, end: Column) -> Column:
    """Compute ``ln(end / start)``, or 0 if undefined.

    A drop to zero returns negative infinity rather than 0, so a total loss is never masked.
    """
    ratio = F.try_divide(end, start)
    return F.when(ratio == 0, -math.inf).otherwise(F.coalesce(F.log(ratio), F.lit(0.0)))


def growth_factor(cumulative_log_return: Column) -> Column:
    """Convert a cumulative log return to a capital growth factor, or null if undefined."""
    return nan_to_null(F.exp(cumulative_log_return))


def drawdown(equity: Column, peak: Column) -> Column:
    """Compute the drawdown from peak equity as a fraction from -1 to 0, or null if undefined."""
    return nan_to_null(F.try_divide(equity, peak)) - 1.0


def daily_rate(annual_rate: float) -> float:
    """Convert an annual rate to the equivalent compound rate per trading day."""
    return math.pow(1.0 + annual_rate, 1.0 / TRADING_DAYS_PER_YEAR) - 1.0


def sharpe_ratio(
    mean: Column, stddev: Column, risk_free_rate: float = RISK_FREE_RATE
) -> Column:
    """Compute the annualised Sharpe ratio from the mean and stddev of daily returns, or null if undefined."""
    daily_sharpe = F.try_divide(mean - daily_rate(risk_free_rate), stddev)
    return nan_to_null(daily_sharpe * math.sqrt(TRADING_DAYS_PER_YEAR))
