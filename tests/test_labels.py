import random

import pytest

from tests.awkward_tables import random_walk
from tests.support import column, day, create_landed_df, create_bars_df
from tickertone.operators import labels
from tickertone.operators.labels import Barriers


def test_barrier_label_prioritizes_upper_barrier_and_includes_current_return(spark):
    bars_df = create_bars_df(
        spark, A=[100, 100, 94, 106, 106, 106, 106, 99, 99, 99, 99, 99]
    )
    labelled_df = labels.with_barrier_label(
        bars_df, Barriers(horizon=3, upper=0.05, lower=-0.05)
    )
    assert column(labelled_df, "barrier_label") == [
        None,
        1,
        1,
        1,
        0,
        -1,
        -1,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_constant_series_is_labelled_buy(spark):
    labelled_df = labels.with_barrier_label(
        create_bars_df(spark, A=[50] * 8), Barriers(horizon=3)
    )
    assert column(labelled_df, "barrier_label") == [
        None,
        None,
        1,
        1,
        None,
        None,
        None,
        None,
    ]


def test_horizon_of_one_uses_only_current_return(spark):
    bars_df = create_bars_df(spark, A=[100, 110, 99, 99, 1, 1])
    labelled_df = labels.with_barrier_label(
        bars_df, Barriers(horizon=1, upper=0.05, lower=-0.05)
    )
    assert column(labelled_df, "barrier_label") == [None, 1, -1, 0, None, None]


@pytest.mark.parametrize("horizon", [0, -3])
def test_rejects_horizon_below_one(horizon):
    with pytest.raises(ValueError, match="horizon"):
        Barriers(horizon=horizon)


def test_labelled_features_drops_first_49_and_last_11_rows_of_clean_series(spark):
    closes = random_walk(random.Random(5), 63)
    bars = [
        (symbol, day(n), *[close] * 5, 1)
        for symbol, length in {"LONG": 63, "SHORT": 60}.items()
        for n, close in enumerate(closes[:length], start=1)
    ]
    result_df = labels.labelled_features(
        create_landed_df(spark, "price_bars", bars * 2)
    ).select("symbol", "trade_date")
    assert sorted(result_df.collect()) == [("LONG", day(n)) for n in (50, 51, 52)]


def test_first_touch_label_uses_earliest_barrier_hit(spark):
    bars_df = create_bars_df(spark, A=[100, 101, 100, 80, 130, 130, 130])
    first_touch = (
        labels.label_first_touches(bars_df, Barriers(horizon=3))
        .orderBy("trade_date")
        .first()
    )
    assert tuple(first_touch) == ("A", day(3), -1, 1, day(4), pytest.approx(-0.2), 1)
