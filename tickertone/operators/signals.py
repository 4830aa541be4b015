"""Clean trading signals and apply news sentiment overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import sum_or_zero
from tickertone.functions.trading import BUY, SELL, SIGNALS, override_signal
from tickertone.operators.joins import join_on_day
from tickertone.operators.sentiment import key_by_trade_date
from tickertone.sources.schemas import BAR_KEY, SIGNAL_KEY

# Sentiment thresholds for reporting, trading and parameter sweeps.
REPORT_THRESHOLD = 10
TRADING_THRESHOLD = 20
SWEEP_THRESHOLDS = (5, 10, 20, 40, 80, 90)
# No score exceeds this threshold, so it represents the baseline model without an override.
NO_OVERRIDE = 100


def filter_valid_signals(signals: DataFrame) -> DataFrame:
    """Keep sell, hold and buy signals, dropping nulls and error codes."""
    return signals.filter(F.col("predicted_signal").isin(*SIGNALS))


def clean_signals(signals: DataFrame) -> DataFrame:
    """Deduplicate valid signals. Grouping by symbol and day avoids another shuffle when joining bars or news."""
    distinct_signals = F.collect_set(F.struct("model_name", "predicted_signal")).alias(
        "signals"
    )
    daily_df = filter_valid_signals(signals).groupBy(BAR_KEY).agg(distinct_signals)
    return daily_df.select(*BAR_KEY, F.inline("signals")).select(
        *SIGNAL_KEY, "predicted_signal"
    )


def with_sentiment_score(df: DataFrame, sentiment_df: DataFrame) -> DataFrame:
    """Join ``sentiment_score`` on symbol and ``trade_date``, defaulting to 0 on days without news."""
    scores = key_by_trade_date(sentiment_df).select(*BAR_KEY, "sentiment_score")
    return join_on_day(df, scores, "left").fillna({"sentiment_score": 0.0})


def adjusted_signal(lower: Column | float, upper: Column | float) -> Column:
    """Return ``predicted_signal`` with the ``sentiment_score`` override applied."""
    return override_signal(
        F.col("predicted_signal"), F.col("sentiment_score"), lower, upper
    )


def with_override(
    df: DataFrame, lower: float = -REPORT_THRESHOLD, upper: float = REPORT_THRESHOLD
) -> DataFrame:
    """Add ``adjusted_signal`` and a ``was_changed`` flag for rows where it differs from the prediction."""
    adjusted = adjusted_signal(lower, upper)
    return df.withColumns(
        {
            "adjusted_signal": adjusted,
            "was_changed": adjusted != F.col("predicted_signal"),
        }
    )


def explode_strategy_variants(df: DataFrame, lower: float, upper: float) -> DataFrame:
    """Explode each row into two ``strategy`` variants: ``base`` (original signal) and ``adjusted`` (overridden)."""
    by_strategy = F.create_map(
        F.lit("base"),
        "predicted_signal",
        F.lit("adjusted"),
        adjusted_signal(lower, upper),
    )
    passthrough_cols = [name for name in df.columns if name != "predicted_signal"]
    return df.select(
        *passthrough_cols, F.explode(by_strategy).alias("strategy", "predicted_signal")
    )


def override_counts(
    df: DataFrame,
    threshold_pairs: Sequence[tuple[float, float]],
    keys: Sequence[str] = ("model_name",),
) -> DataFrame:
    """Count triggered overrides and changed signals for each pair of lower and upper thresholds.

    Scores have one decimal place, so signals are pre-aggregated to a few thousand rows per key
    before being exploded over the threshold pairs.
    """
    signal = F.col("predicted_signal")
    score = F.col("sentiment_score")
    count = F.col("count")
    lower_bounds, upper_bounds = (
        F.lit(list(bounds)) for bounds in zip(*threshold_pairs, strict=True)
    )
    is_below = score < F.col("lower_threshold")
    is_above = ~is_below & (score > F.col("upper_threshold"))
    return (
        df.groupBy(*keys, signal, score)
        .count()
        .select(
            "*",
            F.inline(F.arrays_zip(lower_bounds, upper_bounds)).alias(
                "lower_threshold", "upper_threshold"
            ),
        )
        .groupBy(*keys, "lower_threshold", "upper_threshold")
        .agg(
            F.sum(count).alias("signals"),
            sum_or_zero(F.when(is_below | is_above, count)).alias("triggered"),
            sum_or_zero(F.when(is_below & (signal != SELL), count)).alias(
                "changed_to_sell"
            ),
            sum_or_zero(F.when(is_above & (signal != BUY), count)).alias(
                "changed_to_buy"
            ),
        )
        .withColumn(
            "changed_signals", F.col("changed_to_sell") + F.col("changed_to_buy")
        )
    )
