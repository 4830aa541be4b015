"""Backtest parameter sweeps over thresholds and costs, with result ranking and threshold selection.

Each parameter grid is a literal array that is exploded after the data is partitioned by series,
so each row is shuffled once regardless of grid size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import TOLERANCE, finite_or_null, is_finite
from tickertone.functions.trading import HOLD, override_signal
from tickertone.operators import backtest
from tickertone.operators.ranking import exact_median
from tickertone.operators.series import BY_MODEL, BY_SYMBOL, Series
from tickertone.operators.signals import NO_OVERRIDE, SWEEP_THRESHOLDS
from tickertone.sources.workspace import materialize

BASIS_POINTS = 10_000
DEFAULT_THRESHOLDS = (*SWEEP_THRESHOLDS, NO_OVERRIDE)


def override_ledgers(
    df: DataFrame, threshold_pairs: Sequence[tuple[int, int]], series: Series = BY_MODEL
) -> DataFrame:
    """Build each series' daily ledger for every pair of ``lower_threshold`` and ``upper_threshold``."""
    base_signal = F.col("base_signal")
    variant = F.col("variant")
    signals = [
        override_signal(base_signal, F.col("sentiment_score"), lower, upper)
        for lower, upper in threshold_pairs
    ]
    lower_bounds, upper_bounds = (
        F.lit(list(bounds)) for bounds in zip(*threshold_pairs, strict=True)
    )
    returns_df = backtest.with_market_returns(df, series).withColumnRenamed(
        "predicted_signal", "base_signal"
    )
    return backtest.simulate_variants(returns_df, signals, series).withColumns(
        {
            "lower_threshold": lower_bounds[variant],
            "upper_threshold": upper_bounds[variant],
            "was_changed": F.col("predicted_signal") != base_signal,
        }
    )


def threshold_ledgers(
    df: DataFrame,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    series: Series = BY_MODEL,
) -> DataFrame:
    """Build each series' daily ledger per ``threshold``, overriding signals where the absolute score exceeds it."""
    threshold_pairs = [(-threshold, threshold) for threshold in sorted(set(thresholds))]
    return override_ledgers(df, threshold_pairs, series).withColumnRenamed(
        "upper_threshold", "threshold"
    )


def _summarize_overrides(ledgers: DataFrame, series: Series) -> DataFrame:
    return backtest.summarize(
        ledgers, series, F.count_if("was_changed").alias("changed_signals")
    )


def threshold_sweep(
    df: DataFrame,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    series: Series = BY_MODEL,
) -> DataFrame:
    """Compute backtest metrics and the number of changed signals per series and threshold."""
    return _summarize_overrides(
        threshold_ledgers(df, thresholds, series), series.by("threshold")
    )


def threshold_pair_sweep(
    df: DataFrame, threshold_pairs: Sequence[tuple[int, int]], series: Series = BY_MODEL
) -> DataFrame:
    """Compute the ``threshold_sweep`` metrics for lower and upper threshold pairs, which may be asymmetric."""
    ledgers = override_ledgers(df, sorted(set(threshold_pairs)), series)
    return _summarize_overrides(
        ledgers, series.by("lower_threshold", "upper_threshold")
    )


def sentiment_only_sweep(
    daily_df: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Backtest a sentiment-only strategy by applying the override to a constant hold signal."""
    return threshold_sweep(
        daily_df.withColumn("predicted_signal", F.lit(HOLD)), thresholds, BY_SYMBOL
    )


def cost_sweep(
    ledger: DataFrame,
    costs_bps: Sequence[int] = (0, 5, 10, 20, 50),
    flip_charges: Sequence[int] = (1, 2),
    series: Series = BY_MODEL,
) -> DataFrame:
    """Compute each series' net return per transaction cost, charging a position reversal as ``flip_charge`` trades.

    Costs are linear in log returns, so three sums per series cover the whole grid.
    """
    signal = F.col("predicted_signal")
    gross_return = F.col("gross")
    charged_trades = F.col("charged_trades")
    return (
        ledger.withColumn("is_flip", signal * series.shifted(signal, -1) < 0)
        .groupBy(*series.keys)
        .agg(
            finite_or_null(F.sum("strategy_returns")).alias("gross"),
            F.sum("trades").alias("trades"),
            F.count_if("is_flip").alias("flips"),
        )
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .withColumn("flip_charge", F.explode(F.lit(list(flip_charges))))
        .withColumn(
            "charged_trades",
            F.col("trades") + F.col("flips") * (F.col("flip_charge") - 1),
        )
        .select(
            *series.keys,
            "cost_bps",
            "flip_charge",
            charged_trades,
            F.expm1(
                gross_return - charged_trades * F.col("cost_bps") / BASIS_POINTS
            ).alias("final_return_tc"),
            (gross_return * BASIS_POINTS / charged_trades).alias("break_even_bps"),
        )
    )


def _with_best_threshold(
    df: DataFrame, keys: Sequence[str], metric: Column
) -> DataFrame:
    """Flag each key's threshold with the highest metric as ``is_best``.

    Ties within ``TOLERANCE`` go to the largest threshold, which overrides the fewest signals.
    """
    key_window = Window.partitionBy(*keys)
    threshold = F.col("threshold")
    return (
        df.withColumn(
            "_tied",
            F.when(F.max(metric).over(key_window) - metric <= TOLERANCE, threshold),
        )
        .withColumn("is_best", threshold == F.max("_tied").over(key_window))
        .drop("_tied")
    )


def leaderboard(sweep_df: DataFrame) -> DataFrame:
    """Rank each model and threshold of a sweep by its median net return over all symbols."""
    keys = ["model_name", "threshold"]
    net_return = F.col("final_return_tc")
    flagged_df = _with_best_threshold(
        sweep_df.filter(is_finite(net_return)), BY_MODEL.keys, net_return
    )
    required_cols = [
        *keys,
        net_return,
        "sharpe_ratio",
        "max_drawdown",
        "outperformance",
        "is_best",
    ]
    results = materialize(flagged_df.select(required_cols), "sweep")
    summary_df = results.groupBy(keys).agg(
        F.count("*").alias("symbols"),
        F.avg(net_return).alias("mean_return_tc"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.min("max_drawdown").alias("worst_drawdown"),
        F.count_if(F.col("outperformance") > TOLERANCE).alias("symbols_beating_hold"),
        F.count_if("is_best").alias("symbols_best"),
    )
    # The global window sees only one row per model and threshold. A fractional frame bound requires SQL syntax.
    at_or_below_window = f"ORDER BY median_return_tc RANGE BETWEEN UNBOUNDED PRECEDING AND {TOLERANCE}D FOLLOWING"
    rank = F.expr(f"1 + count(*) OVER () - count(*) OVER ({at_or_below_window})").cast(
        "int"
    )
    return summary_df.join(
        exact_median(results, keys, "final_return_tc", "median_return_tc"), keys
    ).select(
        *summary_df.columns[:4],
        "median_return_tc",
        *summary_df.columns[4:],
        rank.alias("place"),
    )


def walk_forward_thresholds(ledgers: DataFrame, series: Series = BY_MODEL) -> DataFrame:
    """Select each quarter's threshold by its net return in prior quarters and report its out-of-sample return."""
    quarter_return = F.col("earned")
    prior_return = F.col("record")
    is_best = F.col("is_best")
    quarterly_series = Series((*series.keys, "threshold"), "quarter_start")
    quarter_keys = [*series.keys, "quarter_start"]
    candidates = (
        ledgers.groupBy(
            *quarterly_series.keys,
            F.trunc(series.order, "quarter").alias("quarter_start"),
        )
        .agg(
            F.count("*").alias("trading_days"),
            F.sum(
                F.coalesce(finite_or_null(F.col("strategy_returns_tc")), F.lit(0.0))
            ).alias("earned"),
        )
        .withColumn("record", F.sum(quarter_return).over(quarterly_series.earlier))
        .filter(prior_return.isNotNull())
    )
    return (
        _with_best_threshold(candidates, quarter_keys, prior_return)
        .groupBy(quarter_keys)
        .agg(
            F.max(F.when(is_best, F.col("threshold"))).alias("chosen_threshold"),
            F.max("trading_days").alias("trading_days"),
            F.max(F.when(is_best, quarter_return)).alias("chosen_log_return"),
            F.max(F.when(F.col("threshold") == NO_OVERRIDE, quarter_return)).alias(
                "base_log_return"
            ),
        )
    )
