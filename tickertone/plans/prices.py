"""Returns, indicators and labels for daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import bars, charts, exponential, indicators, labels, series
from tickertone.operators.labels import Barriers
from tickertone.plans import inputs
from tickertone.sources.schemas import BAR_KEY, INDICATOR_COLUMNS
from tickertone.sources.tables import load


def price_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, invalid, missing and stale bars per symbol."""
    return bars.bar_quality(load(spark, data_dir, "price_bars"))


def bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, tagged red or green for a volume chart."""
    return charts.bar_directions(load(spark, data_dir, "price_bars"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's forward-filled close, trailing simple return and forward log return."""
    return series.with_forward_return(
        series.with_simple_return(inputs.closes(spark, data_dir))
    ).drop("row_number")


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted standard deviation of daily returns at spans 20 and 100."""
    spans = {"vol_span_20": 20, "vol_span_100": 100}
    return exponential.with_ewm_volatility(
        inputs.closes(spark, data_dir), spans
    ).select(*BAR_KEY, *spans)


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six technical indicators for every bar, including warm-up rows."""
    return indicators.with_indicators(inputs.closes(spark, data_dir)).select(
        *BAR_KEY, *INDICATOR_COLUMNS
    )


def volatility_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as buy, sell or hold using volatility-scaled barriers."""
    labelled = labels.with_barrier_label(inputs.closes(spark, data_dir))
    return labelled.select(*BAR_KEY, "filled_close", "barrier", "barrier_label")


def fixed_barrier_labels(
    spark: SparkSession, data_dir: str, width: float = 0.05
) -> DataFrame:
    """Label each bar using a fixed upper barrier, a fixed lower barrier, and both."""
    barrier_configs = {
        "label_both_fixed": Barriers(upper=width, lower=-width),
        "label_upper_fixed": Barriers(upper=width),
        "label_lower_fixed": Barriers(lower=-width),
    }
    return labels.with_barrier_labels(
        inputs.closes(spark, data_dir), barrier_configs
    ).select(*BAR_KEY, *barrier_configs)


def barrier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's label distribution by horizon, barrier width and volatility span."""
    return labels.label_distribution(inputs.closes(spark, data_dir))


def first_touch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by the first barrier that a later close touches, and include the exit date."""
    return labels.label_first_touches(inputs.closes(spark, data_dir))
