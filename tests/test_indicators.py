import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import random_walk
from tests.support import assert_same_rows, column, day, create_bars_df
from tickertone.operators import indicators
from tickertone.operators.exponential import with_ema, with_ewm_volatility
from tickertone.operators.series import Series, with_forward_return, with_simple_return


def recursive_ema(closes, span):
    smoothing = 2 / (span + 1)
    average = None
    weight = 1.0
    averages = []
    for close in closes:
        weight *= 1 - smoothing
        if close is not None:
            average = (
                close
                if average is None
                else (weight * average + smoothing * close) / (weight + smoothing)
            )
            weight = 1.0
        averages.append(average)
    return averages


def test_returns_handle_null_and_zero_closes(spark):
    df = with_forward_return(
        with_simple_return(create_bars_df(spark, A=[None, 10, None, 20, 0, 5, -5]))
    )
    assert column(df, "simple_return") == [None, None, 0, 1, -1, None, -2]
    assert column(df, "forward_log_return") == [0, 0, 0, -math.inf, 0, 0, 0]


def test_ema_starts_at_the_first_close(spark):
    bars_df = create_bars_df(spark, A=[None, 10, 12, 11, 15, None])
    assert column(with_ema(bars_df, "ema", 3), "ema") == pytest.approx(
        [None, 10, 11, 11, 13, 13]
    )
    assert column(with_ema(bars_df, "ema", 1), "ema") == [None, 10, 12, 11, 15, 15]


@pytest.mark.parametrize("span", [2, 20, 100])
def test_ema_and_volatility_match_reference_on_long_series(spark, span):
    rng = random.Random(span)
    closes = [
        None if rng.random() < 0.05 else 100 + rng.gauss(0, 5) for _ in range(17_000)
    ]
    closes[3_000:3_400] = [None] * 400
    df = with_ewm_volatility(
        with_ema(create_bars_df(spark, A=closes), "ema", span), {"volatility": span}
    )
    result = df.toPandas().sort_values("trade_date")
    expected_volatility = (
        pd.Series(closes, dtype=float).ffill().pct_change().ewm(span=span).std()
    )
    np.testing.assert_allclose(
        result.ema,
        np.array(recursive_ema(closes, span), dtype=float),
        rtol=0,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result.volatility, expected_volatility, rtol=0, atol=1e-12
    )


def test_volatility_requires_two_returns_and_is_zero_for_constant_returns(spark):
    df = with_ewm_volatility(
        create_bars_df(spark, A=[100, 110, 99], B=[1, 3, 9, 27]), {"volatility": 3}
    )
    assert column(df.where("symbol = 'A'"), "volatility") == pytest.approx(
        [None, None, math.sqrt(0.02)]
    )
    assert column(df.where("symbol = 'B'"), "volatility") == [None, None, 0, 0]


def test_volatility_of_a_halted_stock_never_reaches_zero(spark):
    df = with_ewm_volatility(
        create_bars_df(spark, A=[10, 11] + [12] * 2_000), {"volatility": 2}
    )
    assert min(column(df, "volatility")[2:]) > 0


def test_volatility_is_stable_across_long_run_of_null_returns(spark):
    closes = [10, 11, 10] + [0] * 500 + [10, 12]
    volatility = column(
        with_ewm_volatility(create_bars_df(spark, A=closes), {"volatility": 20}),
        "volatility",
    )
    assert volatility[4:-1] == pytest.approx([volatility[3]] * 500)
    # As earlier weights decay to zero, the variance tends to half the mean squared difference
    # between the new return and the earlier returns.
    squared_diffs = (np.array([0.1, 10 / 11 - 1, -1]) - 0.2) ** 2
    weights = (19 / 21) ** np.array([2, 1, 0])
    assert volatility[-1] == pytest.approx(
        math.sqrt(np.average(squared_diffs, weights=weights) / 2)
    )


def test_moving_statistics_are_null_for_incomplete_windows(spark):
    close = F.col("close_price")
    df = create_bars_df(spark, A=[1, 2, 4, None, 8, 8, 8]).withColumns(
        {
            "mean": indicators.moving_average(close, 2),
            "deviation": indicators.moving_deviation(close, 3),
        }
    )
    assert column(df, "mean") == [None, 1.5, 3, None, None, 8, 8]
    assert column(df, "deviation") == pytest.approx(
        [None, None, math.sqrt(7 / 3), None, None, None, 0]
    )


def test_rsi_edge_cases(spark):
    cases = [(0.5, 0.0), (0.0, 0.0), (-0.25, 0.25), (0.25, 0.25), (None, None)]
    rsi_columns = [
        indicators.rsi(*[F.lit(value).cast("double") for value in case])
        for case in cases
    ]
    assert tuple(spark.range(1).select(rsi_columns).first()) == (
        100,
        None,
        -math.inf,
        50,
        None,
    )


def test_indicators_have_no_lookahead_or_cross_symbol_leakage(spark):
    closes = random_walk(random.Random(3), 120)
    subset_df = indicators.with_indicators(create_bars_df(spark, A=closes[:80]))
    full_df = indicators.with_indicators(
        create_bars_df(spark, A=closes, B=closes[::-1]).repartition(5)
    )
    assert_same_rows(
        full_df.where((F.col("symbol") == "A") & (F.col("trade_date") <= day(80))),
        subset_df,
    )


def test_series_supports_custom_partition_and_order_columns(spark):
    ticks_df = create_bars_df(spark, A=[10, 12, 11, 15]).toDF(
        "venue", "moment", "close_price"
    )
    ema_df = with_ema(
        ticks_df, "ema", 3, Series(("venue",), "moment")
    ).withColumnRenamed("moment", "trade_date")
    assert column(ema_df, "ema") == pytest.approx([10, 11, 11, 13])


def test_rejects_invalid_spans(spark):
    bars_df = create_bars_df(spark, A=[1])
    with pytest.raises(ValueError, match="span"):
        with_ema(bars_df, span=0)
    with pytest.raises(ValueError, match="span"):
        with_ewm_volatility(bars_df, {"volatility": 1})
