"""Sentiment overrides, evaluation and backtests for signals from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import (
    alignment,
    backtest,
    charts,
    evaluation,
    labels,
    performance,
    risk,
    signals,
    sweeps,
)
from tickertone.operators.backtest import METRIC_COLUMNS
from tickertone.operators.placebo import placebo_test
from tickertone.operators.series import BY_MODEL
from tickertone.operators.signals import (
    NO_OVERRIDE,
    REPORT_THRESHOLD,
    SWEEP_THRESHOLDS,
    TRADING_THRESHOLD,
)
from tickertone.plans import inputs
from tickertone.sources.schemas import BAR_KEY, SIGNAL_KEY
from tickertone.sources.tables import load

_SWEEP_COLUMNS = (
    *BY_MODEL.keys,
    "threshold",
    "trading_days",
    "changed_signals",
    "signal_changes",
    *METRIC_COLUMNS,
)


def _signals_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.with_sentiment_score(
        inputs.model_signals(spark, data_dir), inputs.news_days(spark, data_dir)
    )


def _barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.with_barrier_label(inputs.closes(spark, data_dir)).select(
        *BAR_KEY, "barrier_label"
    )


def sentiment_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model signal before and after the override for strong sentiment."""
    return signals.with_override(_signals_with_news(spark, data_dir)).select(
        *SIGNAL_KEY,
        "predicted_signal",
        "sentiment_score",
        "adjusted_signal",
        "was_changed",
    )


def override_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed signals per model and threshold pair, including asymmetric pairs."""
    pairs = [
        (-lower, upper) for lower in SWEEP_THRESHOLDS for upper in SWEEP_THRESHOLDS
    ]
    return signals.override_counts(_signals_with_news(spark, data_dir), pairs)


def signal_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's buy and sell chart markers with the prices to plot them at."""
    return charts.signal_markers(
        inputs.model_signals(spark, data_dir), inputs.bars(spark, data_dir)
    )


def price_action_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's candlestick chart data: prices, moving averages, volume and signal markers."""
    return charts.price_action(
        inputs.model_signals(spark, data_dir), inputs.bars(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's signals by barrier label and predicted class."""
    labelled_signals = labels.attach_labels(
        inputs.model_signals(spark, data_dir), _barrier_labels(spark, data_dir)
    )
    return evaluation.confusion_matrix(labelled_signals, ["model_name"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1, before and after the sentiment override."""
    labelled_signals = labels.attach_labels(
        _signals_with_news(spark, data_dir), _barrier_labels(spark, data_dir)
    )
    strategies = signals.explode_strategy_variants(
        labelled_signals, -REPORT_THRESHOLD, REPORT_THRESHOLD
    )
    group_keys = ["model_name", "strategy"]
    return evaluation.classification_report(
        evaluation.confusion_matrix(strategies, group_keys), group_keys
    )


def backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, trades, equity and drawdown per symbol and model."""
    return inputs.ledger(spark, data_dir).select(*SIGNAL_KEY, *backtest.LEDGER_COLUMNS)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, Sharpe ratio, maximum drawdown and win/loss statistics per symbol and model."""
    return backtest.summarize(inputs.ledger(spark, data_dir)).select(
        *BY_MODEL.keys, "trading_days", *METRIC_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every symbol and model at each sentiment threshold and without an override."""
    return sweeps.threshold_sweep(
        inputs.priced_signals_with_news(spark, data_dir)
    ).select(*_SWEEP_COLUMNS)


def uneven_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every symbol and model with separate sell and buy thresholds, including one-sided overrides."""
    thresholds = (REPORT_THRESHOLD, TRADING_THRESHOLD, NO_OVERRIDE)
    pairs = [(-lower, upper) for lower in thresholds for upper in thresholds]
    return sweeps.threshold_pair_sweep(
        inputs.priced_signals_with_news(spark, data_dir), pairs
    ).select(
        *BY_MODEL.keys,
        "lower_threshold",
        "upper_threshold",
        "trading_days",
        "signal_changes",
        *METRIC_COLUMNS,
    )


def tradable_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep using only news published before each close, to avoid look-ahead bias in the override."""
    session_news = alignment.news_by_session(
        inputs.scored_articles(spark, data_dir), load(spark, data_dir, "price_bars")
    )
    session_sentiment = session_news.withColumnRenamed(
        "session_score", "sentiment_score"
    )
    scored_signals = signals.with_sentiment_score(
        inputs.priced_signals(spark, data_dir), session_sentiment
    )
    return sweeps.threshold_sweep(scored_signals).select(*_SWEEP_COLUMNS)


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every combination of model and threshold across all symbols."""
    return sweeps.leaderboard(threshold_sweep(spark, data_dir))


def walk_forward_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each quarter's threshold using only earlier quarters and report its out-of-sample return."""
    return sweeps.walk_forward_thresholds(
        sweeps.threshold_ledgers(inputs.priced_signals_with_news(spark, data_dir))
    )


def override_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' best override and measure how often the same search gains as much with placebo news dates."""
    return placebo_test(inputs.priced_signals_with_news(spark, data_dir))


def trading_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's net return at several transaction cost levels, and its break-even cost."""
    return sweeps.cost_sweep(inputs.ledger(spark, data_dir))


def hold_position_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backtest in which a signal of 0 holds the previous position."""
    ledger = backtest.build_ledger(
        backtest.hold_through_zeros(inputs.priced_signals(spark, data_dir))
    )
    return backtest.summarize(ledger).select(
        *BY_MODEL.keys,
        "trading_days",
        "invested_days",
        F.col("signal_changes").alias("position_changes"),
        "final_return",
        "final_return_tc",
        "sharpe_ratio",
        "max_drawdown",
        "win_rate",
    )


def sentiment_only_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a sentiment-only strategy as a baseline for each threshold."""
    return sweeps.sentiment_only_sweep(inputs.joined_days(spark, data_dir)).select(
        "symbol",
        "threshold",
        "trading_days",
        "invested_days",
        "final_return",
        "final_return_tc",
        "buy_and_hold_return",
        "sharpe_ratio",
        "max_drawdown",
        "win_rate",
    )


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's equal-weighted portfolio of all symbols with buy-and-hold."""
    return performance.portfolio_equity(inputs.ledger(spark, data_dir))


def position_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding period of every long or short position, from entry to exit."""
    return performance.position_spells(inputs.ledger(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a strategy's equity was below its previous peak."""
    return performance.drawdown_episodes(inputs.ledger(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strategy and buy-and-hold returns by calendar month and year."""
    return performance.period_returns(inputs.ledger(spark, data_dir))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's Sharpe ratio and win rate over a rolling window of 63 trading days."""
    return performance.rolling_performance(inputs.ledger(spark, data_dir))


def strategy_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each strategy's return to static exposure, timing and costs, and report its alpha and beta."""
    return risk.return_attribution(inputs.ledger(spark, data_dir))


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's one-day value at risk."""
    return risk.value_at_risk(inputs.ledger(spark, data_dir))


def bootstrap_sharpe_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each strategy's Sharpe ratio."""
    return risk.sharpe_intervals(inputs.ledger(spark, data_dir))


def barrier_trade_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select non-overlapping trades on strong-sentiment days, each held until its first barrier touch or time limit."""
    touch_labels = labels.label_first_touches(inputs.closes(spark, data_dir))
    return performance.select_non_overlapping_trades(
        touch_labels, inputs.news_days(spark, data_dir)
    )
