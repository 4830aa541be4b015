"""Triple-barrier labels, which record whether the price hits a profit or loss barrier within a time limit.

See López de Prado, *Advances in Financial Machine Learning* (2018), chapter 3.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.trading import BUY, HOLD, SELL
from tickertone.operators.bars import clean_bars
from tickertone.operators.exponential import with_ema, with_ewm_volatility
from tickertone.operators.indicators import with_moving_indicators
from tickertone.operators.joins import join_on_day
from tickertone.operators.series import BY_SYMBOL, Series, with_simple_return
from tickertone.sources.schemas import LABELLED_BARS


@dataclass(frozen=True)
class Barriers:
    """Parameters of a triple-barrier labelling rule.

    ``horizon`` is the time limit in rows. ``upper`` and ``lower`` are fixed, signed return
    thresholds. If omitted, they default to plus and minus ``deviations`` times the exponentially
    weighted volatility with the given ``span``.
    """

    horizon: int = 10
    deviations: float = 2.5
    span: int = 20
    upper: float | None = None
    lower: float | None = None

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least 1, got {self.horizon}")

    @property
    def needs_volatility(self) -> bool:
        return self.upper is None or self.lower is None


STANDARD_BARRIERS = Barriers()


def _with_label_inputs(
    bars: DataFrame, rules: Sequence[Barriers], series: Series
) -> DataFrame:
    """Add the maximum and minimum cumulative return per distinct horizon and the volatility per distinct span."""
    horizons = sorted({rule.horizon for rule in rules})
    simple_return = F.col("simple_return")
    order_col = F.col(series.order)
    lead_returns = {
        f"_return_{step}": series.shifted(simple_return, step)
        for step in range(1, horizons[-1])
    }
    post_horizon_dates = {
        f"_beyond_{horizon}": series.shifted(order_col, horizon + 1)
        for horizon in horizons
    }
    cumulative_returns = list(
        accumulate(map(F.col, lead_returns), initial=simple_return)
    )
    extrema = {}
    for horizon in horizons:
        has_full_horizon = (
            F.col("_path")[horizon - 1].isNotNull()
            & F.col(f"_beyond_{horizon}").isNotNull()
        )
        path = F.when(has_full_horizon, F.slice(F.col("_path"), 1, horizon))
        extrema.update(
            {
                f"_high_{horizon}": F.array_max(path),
                f"_low_{horizon}": F.array_min(path),
            }
        )
    df = (
        with_simple_return(bars, series)
        .withColumns(lead_returns | post_horizon_dates)
        .withColumn("_path", F.array(cumulative_returns))
        .withColumns(extrema)
        .drop("_path", *lead_returns, *post_horizon_dates)
    )
    spans = {
        f"_volatility_{rule.span}": rule.span for rule in rules if rule.needs_volatility
    }
    return with_ewm_volatility(df, spans, series) if spans else df


def _drop_label_inputs(df: DataFrame) -> DataFrame:
    return df.drop(
        *[
            name
            for name in df.columns
            if name.startswith(("_high_", "_low_", "_volatility_"))
        ]
    )


def _barrier_width(rule: Barriers) -> Column:
    return F.col(f"_volatility_{rule.span}") * rule.deviations


def _barrier_outcome(high: Column, low: Column, upper: Column, lower: Column) -> Column:
    reached_upper = high >= upper
    reached_lower = low <= lower
    has_null_input = reached_upper.isNull() | reached_lower.isNull()
    return (
        F.when(has_null_input, None)
        .when(reached_upper, BUY)
        .when(reached_lower, SELL)
        .otherwise(HOLD)
    )


def _barrier_label(rule: Barriers) -> Column:
    upper = _barrier_width(rule) if rule.upper is None else F.lit(rule.upper)
    lower = -_barrier_width(rule) if rule.lower is None else F.lit(rule.lower)
    return _barrier_outcome(
        F.col(f"_high_{rule.horizon}"), F.col(f"_low_{rule.horizon}"), upper, lower
    )


def with_barrier_labels(
    bars: DataFrame, rules: Mapping[str, Barriers], series: Series = BY_SYMBOL
) -> DataFrame:
    """Add one label column per named rule to cleaned bars.

    A row's path is the cumulative sum of ``horizon`` simple returns, starting with its own. The label
    is 1 if the path ever reaches the upper barrier, even after touching the lower one, -1 if it
    reaches only the lower barrier, and 0 otherwise. It is null where a return or barrier is missing,
    and on the last ``horizon + 1`` rows of a series.
    """
    df = _with_label_inputs(bars, list(rules.values()), series)
    return _drop_label_inputs(
        df.withColumns({name: _barrier_label(rule) for name, rule in rules.items()})
    )


def with_barrier_label(
    bars: DataFrame, rule: Barriers = STANDARD_BARRIERS, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``barrier_label`` for a single rule and, if the rule uses volatility, the ``barrier`` width."""
    label_cols = {"barrier": _barrier_width(rule)} if rule.needs_volatility else {}
    label_cols["barrier_label"] = _barrier_label(rule)
    return _drop_label_inputs(
        _with_label_inputs(bars, [rule], series).withColumns(label_cols)
    )


def attach_labels(
    bars: DataFrame, labels: DataFrame, how: str = "inner", series: Series = BY_SYMBOL
) -> DataFrame:
    """Join separately stored labels to bars. A ``left`` join keeps unlabelled bars."""
    return join_on_day(bars, labels, how, series)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Infinite values are kept."""
    return df.dropna()


def with_label_and_indicators(
    bars: DataFrame, rule: Barriers = STANDARD_BARRIERS
) -> DataFrame:
    """Add the barrier label and six indicators to cleaned bars. Any of these may be null."""
    # Apply the date-ordered windows first, because each exponential statistic needs its own sort order.
    return with_ema(with_barrier_label(with_moving_indicators(bars), rule)).select(
        LABELLED_BARS.names
    )


def labelled_features(bars: DataFrame, rule: Barriers = STANDARD_BARRIERS) -> DataFrame:
    """Clean raw bars, add the barrier label and six indicators, and drop incomplete rows."""
    return drop_incomplete(with_label_and_indicators(clean_bars(bars), rule))


def label_distribution(
    bars: DataFrame,
    horizons: Sequence[int] = (5, 10, 20),
    deviations: Sequence[float] = (1.5, 2.5, 3.5),
    spans: Sequence[int] = (20, 100),
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Count labels per series for every combination of horizon, barrier width and span.

    Rows are exploded over the combinations just before the final aggregation, so the exploded rows
    are never sorted or shuffled.
    """
    rules = [
        Barriers(horizon=horizon, span=span)
        for horizon, span in product(horizons, spans)
    ]
    rule_structs = [
        F.struct(
            F.lit(rule.horizon).alias("horizon"),
            F.lit(rule.span).alias("span"),
            F.col(f"_high_{rule.horizon}").alias("high"),
            F.col(f"_low_{rule.horizon}").alias("low"),
            F.col(f"_volatility_{rule.span}").alias("volatility"),
        )
        for rule in rules
    ]
    width = F.col("volatility") * F.col("deviations")
    label = F.col("label")
    return (
        _with_label_inputs(bars, rules, series)
        .select(*series.keys, F.inline(F.array(*rule_structs)))
        .withColumn(
            "deviations", F.explode(F.lit([float(value) for value in deviations]))
        )
        .withColumn(
            "label", _barrier_outcome(F.col("high"), F.col("low"), width, -width)
        )
        .groupBy(*series.keys, "horizon", "deviations", "span")
        .agg(
            F.count_if(label == BUY).alias("buys"),
            F.count_if(label == SELL).alias("sells"),
            F.count_if(label == HOLD).alias("holds"),
            F.count_if(label.isNull()).alias("unlabelled"),
        )
    )


def label_first_touches(
    bars: DataFrame, rule: Barriers = STANDARD_BARRIERS, series: Series = BY_SYMBOL
) -> DataFrame:
    """Label each bar by the first volatility barrier that later closes touch, and add the exit date and return.

    Unlike the standard label, this excludes the row's own return and respects the order of
    touches, so it describes a trade that could have been entered at the row's close.
    """
    if rule.upper is not None or rule.lower is not None:
        raise ValueError("first touches are defined for volatility barriers only")
    close = F.col("filled_close")
    barrier = F.col("barrier")
    order_col = F.col(series.order)
    steps = range(1, rule.horizon + 1)
    returns = F.col("_moves")
    dates = F.col("_dates")
    rows_held = F.col("rows_held")
    exit_return = F.col("exit_return")
    touch_steps = [F.when(F.abs(returns[step - 1]) >= barrier, step) for step in steps]
    return (
        with_barrier_label(bars, rule, series)
        .withColumns(
            {
                "_moves": F.array(
                    *[
                        F.try_divide(series.shifted(close, step), close) - 1.0
                        for step in steps
                    ]
                ),
                "_dates": F.array(*[series.shifted(order_col, step) for step in steps]),
            }
        )
        .filter((close > 0) & (barrier > 0) & dates[rule.horizon - 1].isNotNull())
        .withColumn("rows_held", F.coalesce(*touch_steps, F.lit(rule.horizon)))
        .withColumn("exit_return", F.element_at(returns, rows_held))
        .select(
            *series.keys,
            order_col,
            F.when(exit_return >= barrier, BUY)
            .when(exit_return <= -barrier, SELL)
            .otherwise(HOLD)
            .alias("touch_label"),
            rows_held,
            F.element_at(dates, rows_held).alias("exit_date"),
            exit_return,
            "barrier_label",
        )
    )
