"""Backtest performance analysis: portfolio equity, positions, drawdowns, period returns and rolling metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import format_month, format_year
from tickertone.functions.numeric import TOLERANCE, is_finite, ratio_or_zero
from tickertone.functions.trading import (
    BUY,
    HOLD,
    SELL,
    growth_factor,
    override_signal,
    position_side,
    sharpe_ratio,
)
from tickertone.operators.backtest import with_drawdown
from tickertone.operators.joins import join_on_day
from tickertone.operators.sentiment import key_by_trade_date
from tickertone.operators.series import BY_MODEL, Series
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.sources.schemas import BAR_KEY


def portfolio_equity(
    ledger: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute the equity curve of a portfolio weighted equally across each day's symbols, including flat ones."""
    portfolio = Series(tuple(keys))
    signal = F.col("predicted_signal")
    daily_equity = (
        ledger.filter(is_finite(F.col("returns")))
        .groupBy(*keys, "trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(signal == BUY).alias("longs"),
            F.count_if(signal == SELL).alias("shorts"),
            F.avg(F.expm1("strategy_returns_tc")).alias("portfolio_return"),
            F.avg(F.expm1("returns")).alias("benchmark_return"),
        )
        .withColumns(
            {
                "equity": F.product(F.col("portfolio_return") + 1.0).over(
                    portfolio.so_far
                ),
                "benchmark_equity": F.product(F.col("benchmark_return") + 1.0).over(
                    portfolio.so_far
                ),
            }
        )
    )
    return with_drawdown(daily_equity.drop("benchmark_return"), portfolio, "equity")


def position_spells(ledger: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Return one row per continuous long or short position, with its gross and worst cumulative returns."""
    day = F.col(series.order)
    signal = F.col("predicted_signal")
    cumulative_return = F.col("_result")
    positions = series.by("_spell")
    all_finite = F.bool_and(is_finite(F.col("returns")))
    return (
        ledger.withColumns(
            {
                "_spell": F.sum("trades").over(series.so_far),
                "_next_day": series.shifted(day, 1),
            }
        )
        .filter(signal != HOLD)
        .withColumn("_result", F.sum("strategy_returns").over(positions.so_far))
        .groupBy(*positions.keys)
        .agg(
            F.min(day).alias("entry_date"),
            position_side(F.max(signal)).alias("side"),
            F.max_by("_next_day", day).alias("exit_date"),
            F.count("*").alias("days_held"),
            F.when(all_finite, F.expm1(F.max_by(cumulative_return, day))).alias(
                "gross_return"
            ),
            F.when(all_finite, F.expm1(F.min(cumulative_return))).alias("worst_return"),
        )
        .drop("_spell")
    )


def drawdown_episodes(ledger: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Return one row per drawdown episode, with its depth, trough date and recovery date."""
    day = F.col(series.order)
    drawdown = F.col("drawdown")
    depth = F.col("depth")
    in_drawdown = (drawdown < -TOLERANCE).eqNullSafe(True)
    episodes = series.by("_episode")
    return (
        ledger.withColumns(
            {
                "_episode": F.count_if(~in_drawdown).over(series.so_far),
                "_next_day": series.shifted(day, 1),
            }
        )
        .filter(in_drawdown)
        .withColumn("depth", F.min(drawdown).over(episodes.whole))
        .groupBy(*episodes.keys)
        .agg(
            F.min(day).alias("start_date"),
            F.count("*").alias("days_under"),
            F.min(depth).alias("depth"),
            F.min(F.when(drawdown - depth <= TOLERANCE, day)).alias("trough_date"),
            F.max_by("_next_day", day).alias("recovery_date"),
        )
        .drop("_episode")
    )


def period_returns(ledger: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Compute each series' returns per calendar month and year. Yearly values are rolled up from monthly totals."""
    month = F.col("month")
    return_cols = {
        "gross_return": "strategy_returns",
        "net_return": "strategy_returns_tc",
        "buy_and_hold_return": "returns",
    }
    return (
        ledger.groupBy(*series.keys, F.trunc(series.order, "month").alias("month"))
        .agg(
            F.count("*").alias("days"),
            *[F.sum(name).alias(name) for name in ("trades", *return_cols.values())],
        )
        .withColumn(
            "period_name", F.explode(F.array(format_month(month), format_year(month)))
        )
        .groupBy(*series.keys, "period_name")
        .agg(
            F.sum("days").alias("trading_days"),
            F.sum("trades").alias("signal_changes"),
            *[
                (growth_factor(F.sum(source)) - 1.0).alias(name)
                for name, source in return_cols.items()
            ],
        )
    )


def rolling_performance(
    ledger: DataFrame, periods: int = 63, series: Series = BY_MODEL
) -> DataFrame:
    """Compute the rolling Sharpe ratio and win rate over ``periods`` trading days, omitting partial windows."""
    returns = F.col("strategy_returns")
    frame = series.last_rows(periods)
    running_counts = {
        "_wins": F.count_if(returns > 0).over(series.so_far),
        "_moves": F.count_if(returns != 0).over(series.so_far),
    }
    # Derive window counts from differences of running counts to avoid rescanning the frame.
    win_count, nonzero_count = (
        F.col(name) - F.lag(name, periods, 0).over(series.ordered)
        for name in running_counts
    )
    metrics = {
        f"sharpe_{periods}": sharpe_ratio(
            F.sum(returns).over(frame) / periods, F.stddev_samp(returns).over(frame)
        ),
        f"win_rate_{periods}": ratio_or_zero(win_count, nonzero_count),
    }
    return (
        ledger.withColumns(
            {**running_counts, "_position": F.row_number().over(series.ordered)}
        )
        .withColumns(metrics)
        .filter(F.col("_position") >= periods)
        .select(*series.keys, series.order, *metrics)
    )


def select_non_overlapping_trades(
    touches: DataFrame, news_days: DataFrame, threshold: float = TRADING_THRESHOLD
) -> DataFrame:
    """Select non-overlapping trades that enter on strong sentiment days and exit at the first barrier touch.

    Whether a candidate is selected depends on the previous trade, so each symbol's candidates, at
    most one per day, are collected into an array and reduced in date order.
    """
    signal = F.col("signal")
    daily_signals = key_by_trade_date(news_days).select(
        *BAR_KEY,
        override_signal(
            F.lit(HOLD), F.col("sentiment_score"), -threshold, threshold
        ).alias("signal"),
    )
    trade_struct = F.struct("trade_date", "exit_date", signal, "exit_return")
    candidates = F.col("candidates")

    def add_if_no_overlap(selected: Column, candidate: Column) -> Column:
        overlaps = (
            candidate["trade_date"] < F.try_element_at(selected, F.lit(-1))["exit_date"]
        )
        return F.when(overlaps, selected).otherwise(
            F.concat(selected, F.array(candidate))
        )

    trade = F.col("trade")
    return (
        join_on_day(touches, daily_signals.filter(signal != HOLD))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(trade_struct)).alias("candidates"))
        .select(
            "symbol",
            F.posexplode(
                F.aggregate(candidates, F.slice(candidates, 1, 0), add_if_no_overlap)
            ).alias("position", "trade"),
        )
        .select(
            "symbol",
            (F.col("position") + 1).alias("trade_number"),
            trade["trade_date"].alias("entry_date"),
            trade["exit_date"].alias("exit_date"),
            position_side(trade["signal"]).alias("side"),
            (trade["signal"] * trade["exit_return"] + 0.0).alias("trade_return"),
        )
    )
