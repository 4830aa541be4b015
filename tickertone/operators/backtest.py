"""Backtesting with window functions. Each symbol and strategy pair is one series in a shared table.

A signal is executed at that day's close and held until the next row's close. Returns are
logarithmic, so equity is the exponential of a running sum. All steps share one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import trading
from tickertone.functions.numeric import nan_to_null, ratio_or_zero, has_multiple_values
from tickertone.functions.trading import (
    HOLD,
    RISK_FREE_RATE,
    TRADING_COST,
    growth_factor,
)
from tickertone.operators.joins import join_on_day
from tickertone.operators.series import BY_MODEL, Series, with_forward_return
from tickertone.sources.schemas import BAR_KEY

LEDGER_COLUMNS = (
    "predicted_signal",
    "returns",
    "strategy_returns",
    "trades",
    "strategy_returns_tc",
    "cum_returns",
    "cum_strategy_returns",
    "accum_buy_and_hold",
    "accum_strategy_returns",
    "accum_strategy_returns_tc",
    "drawdown",
)
METRIC_COLUMNS = (
    "final_return",
    "final_return_tc",
    "buy_and_hold_return",
    "outperformance",
    "sharpe_ratio",
    "max_drawdown",
    "winning_trades",
    "losing_trades",
    "total_trades",
    "win_rate",
    "win_loss_ratio",
)

_VARIANT_TYPE = "struct<signal: int, previous: int, total: double, peak: double>"


def with_close(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``close_price`` from each signal's same-day cleaned bar, dropping unmatched signals."""
    return join_on_day(signals, bars.select(*BAR_KEY, "close_price"))


def with_market_returns(
    df: DataFrame, series: Series = BY_MODEL, strict: bool = False
) -> DataFrame:
    """Add ``returns``, the forward return from each row's close to the next row's.

    A single-row series cannot be backtested. It is dropped, or fails the job if ``strict`` is set.
    """
    order_column = F.col(series.order)
    has_enough_rows = F.col("_has_neighbour")
    if strict:
        message = F.concat_ws(
            " ", F.lit("A backtest needs at least two rows:"), *series.keys
        )
        has_enough_rows = F.assert_true(has_enough_rows, message).isNull()
    return (
        with_forward_return(df, "returns", series)
        .withColumn(
            "_has_neighbour",
            F.coalesce(
                series.shifted(order_column, 1), series.shifted(order_column, -1)
            ).isNotNull(),
        )
        .filter(has_enough_rows)
        .drop("_has_neighbour")
    )


def _strategy_return(signal: Column) -> Column:
    """Compute the signal's return: 0 when flat, even if the market return is infinite. Adding 0.0 normalizes -0.0."""
    return F.when(signal != HOLD, signal * F.col("returns") + 0.0).otherwise(0.0)


def _with_daily_results(
    df: DataFrame, previous_signal: Column, cost: float
) -> DataFrame:
    signal = F.col("predicted_signal")
    trades = F.when(signal == previous_signal, 0).otherwise(1)
    gross_df = df.withColumns(
        {"strategy_returns": _strategy_return(signal), "trades": trades}
    )
    return gross_df.withColumn(
        "strategy_returns_tc", F.col("strategy_returns") - F.col("trades") * cost
    )


def with_strategy_returns(
    df: DataFrame, series: Series = BY_MODEL, cost: float = TRADING_COST
) -> DataFrame:
    """Add ``trades`` and the returns of ``predicted_signal`` before and after transaction costs.

    The first row and every signal change, including a reversal, each count as one trade.
    """
    return _with_daily_results(df, series.shifted(F.col("predicted_signal"), -1), cost)


def with_equity(df: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Add cumulative returns and the equity curves for buy-and-hold and the strategy before and after costs."""
    cum_market, cum_gross, cum_net = (
        F.sum(name).over(series.so_far)
        for name in ("returns", "strategy_returns", "strategy_returns_tc")
    )
    return df.withColumns(
        {
            "cum_returns": nan_to_null(cum_market),
            "cum_strategy_returns": nan_to_null(cum_gross),
            "accum_buy_and_hold": growth_factor(cum_market),
            "accum_strategy_returns": growth_factor(cum_gross),
            "accum_strategy_returns_tc": growth_factor(cum_net),
        }
    )


def with_drawdown(
    df: DataFrame,
    series: Series = BY_MODEL,
    equity_column: str = "accum_strategy_returns",
) -> DataFrame:
    """Add the ``drawdown`` from the running peak, which starts at the first row's equity rather than at 1."""
    equity = F.col(equity_column)
    return df.withColumn(
        "drawdown", trading.drawdown(equity, F.max(equity).over(series.so_far))
    )


def simulate_trades(
    df: DataFrame, series: Series = BY_MODEL, cost: float = TRADING_COST
) -> DataFrame:
    """Compute the ledger for rows that already have market ``returns``."""
    return with_drawdown(
        with_equity(with_strategy_returns(df, series, cost), series), series
    )


def build_ledger(
    df: DataFrame,
    series: Series = BY_MODEL,
    cost: float = TRADING_COST,
    strict: bool = False,
) -> DataFrame:
    """Build the daily ledger from rows with a ``predicted_signal`` and a finite or null ``close_price``."""
    return simulate_trades(with_market_returns(df, series, strict), series, cost)


def simulate_variants(
    df: DataFrame,
    signals: Sequence[Column],
    series: Series = BY_MODEL,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Backtest multiple signal variants on rows that already have market ``returns``.

    Each input row yields one row per ``variant``, the signal's index in ``signals``, with its daily
    results and drawdown. Variants are windowed as separate columns and unpivoted last, so
    additional variants add no rows to any shuffle or sort.
    """
    daily_columns = {}
    peak_columns = {}
    variant_structs = []
    for index, signal in enumerate(signals):
        previous_name, total_name, peak_name = (
            f"_{field}_{index}" for field in ("previous", "total", "peak")
        )
        daily_columns[previous_name] = series.shifted(signal, -1)
        daily_columns[total_name] = nan_to_null(
            F.sum(_strategy_return(signal)).over(series.so_far)
        )
        peak_columns[peak_name] = F.max(total_name).over(series.so_far)
        variant_structs.append(
            F.struct(signal, previous_name, total_name, peak_name).cast(_VARIANT_TYPE)
        )
    unpivoted_df = (
        df.withColumns(daily_columns)
        .withColumns(peak_columns)
        .select(
            *df.columns,
            F.posexplode(F.array(variant_structs)).alias("variant", "_state"),
        )
        .withColumns(
            {
                "predicted_signal": F.col("_state.signal"),
                "drawdown": trading.drawdown(
                    F.exp("_state.total"), F.exp("_state.peak")
                ),
            }
        )
    )
    return _with_daily_results(unpivoted_df, F.col("_state.previous"), cost).drop(
        "_state"
    )


def series_sharpe(risk_free_rate: float = RISK_FREE_RATE) -> Column:
    """Return an aggregate expression for a ledger's Sharpe ratio before costs, including flat days."""
    gross_return = F.col("strategy_returns")
    return F.when(
        has_multiple_values(gross_return),
        trading.sharpe_ratio(
            F.avg(gross_return), F.stddev_samp(gross_return), risk_free_rate
        ),
    )


def summarize(
    ledger: DataFrame,
    series: Series = BY_MODEL,
    *extra_aggs: Column,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Aggregate a ledger into one row of performance metrics per series, plus any ``extra_aggs``.

    Winning and losing trades count days with a gain or a loss. Position changes are counted
    separately, as ``signal_changes``.
    """
    gross_return = F.col("strategy_returns")
    wins = F.col("winning_trades")
    losses = F.col("losing_trades")
    return (
        ledger.groupBy(*series.keys)
        .agg(
            F.count("*").alias("trading_days"),
            F.count_if(F.col("predicted_signal") != HOLD).alias("invested_days"),
            F.sum("trades").alias("signal_changes"),
            (growth_factor(F.sum(gross_return)) - 1.0).alias("final_return"),
            (growth_factor(F.sum("strategy_returns_tc")) - 1.0).alias(
                "final_return_tc"
            ),
            (growth_factor(F.sum("returns")) - 1.0).alias("buy_and_hold_return"),
            series_sharpe(risk_free_rate).alias("sharpe_ratio"),
            F.min("drawdown").alias("max_drawdown"),
            F.count_if(gross_return > 0).alias("winning_trades"),
            F.count_if(gross_return < 0).alias("losing_trades"),
            *extra_aggs,
        )
        .withColumns(
            {
                "outperformance": nan_to_null(
                    F.col("final_return_tc") - F.col("buy_and_hold_return")
                ),
                "total_trades": wins + losses,
                "win_rate": ratio_or_zero(wins, wins + losses),
                "win_loss_ratio": F.coalesce(
                    F.try_divide(wins, losses), F.lit(float("inf"))
                ),
            }
        )
    )


def get_latest_performance(ledger: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Return each series' performance as of its latest ledger date, with its maximum drawdown to date."""
    order_column = F.col(series.order)
    latest_columns = {
        "last_signal": "predicted_signal",
        "gross_equity": "accum_strategy_returns",
        "net_equity": "accum_strategy_returns_tc",
        "drawdown": "drawdown",
    }
    return ledger.groupBy(*series.keys).agg(
        F.count("*").alias("trading_days"),
        F.sum("trades").alias("signal_changes"),
        F.max(order_column).alias("last_date"),
        *[
            F.max_by(source, order_column).alias(name)
            for name, source in latest_columns.items()
        ],
        F.min("drawdown").alias("max_drawdown"),
    )


def hold_through_zeros(df: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Forward-fill non-zero signals, so that signal 0 keeps the previous position instead of closing it."""
    signal = F.col("predicted_signal")
    return df.withColumn(
        "predicted_signal",
        F.coalesce(series.filled(F.when(signal != HOLD, signal)), F.lit(HOLD)),
    )
