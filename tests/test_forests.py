import datetime as dt
import math

import numpy as np
import pytest

from tests.support import assert_same_rows
from tickertone.models import trees
from tickertone.models.features import Scaler
from tickertone.plans import inputs
from tickertone.plans.catalog import equivalent_sql
from tickertone.sources.schemas import BAR_KEY, DOUBLE, schema
from tickertone.sources.tables import load, create_local_dataframe
from tickertone.sources.workspace import materialize

LATEST_COMPLETE_BARS_SQL = f"""
    SELECT symbol, trade_date, close_price, coalesce(sentiment_score, 0)
    FROM (
        SELECT * FROM (
            SELECT * FROM ({equivalent_sql("distinct_bars")})
            JOIN ({equivalent_sql("technical_indicators")}) USING (symbol, trade_date)
            QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
        ) WHERE COLUMNS(*) IS NOT NULL
    ) LEFT JOIN ({equivalent_sql("daily_scores")}) USING (symbol, trade_date)
"""


@pytest.fixture(scope="module")
def days(spark, data_root):
    return materialize(inputs.joined_days(spark, str(data_root / "sf0.01")), "days")


@pytest.fixture(scope="module")
def calendar(days):
    return days.select(*BAR_KEY, "barrier_label").toPandas().sort_values("trade_date")


def count_training_rows(calendar, cutoff_date):
    return (
        (calendar[calendar.trade_date < cutoff_date].groupby("symbol").size() - 9)
        .clip(lower=0)
        .sum()
    )


def holdout_period(calendar):
    return calendar[
        calendar.trade_date >= calendar.trade_date.iloc[-math.ceil(0.3 * len(calendar))]
    ]


def mean_recall(signals):
    return (
        (signals.predicted_signal == signals.barrier_label)
        .groupby(signals.barrier_label)
        .mean()
        .mean()
    )


def test_scaler_uses_population_stddev_and_leaves_constant_features_unscaled(spark):
    feature_schema = schema(rsi=DOUBLE, volume=DOUBLE)
    train_df = create_local_dataframe(
        spark, [(4.0, 0.1), (-math.inf, 0.1), (None, 0.1), (4.0, 0.1)], feature_schema
    )
    test_df = create_local_dataframe(spark, [(8.0, 1.1)], feature_schema)
    assert_same_rows(
        Scaler.fit(train_df, feature_schema.names).transform(test_df), [(3.0, 1.0)]
    )
    assert_same_rows(
        Scaler.fit(train_df.limit(0), feature_schema.names).transform(test_df),
        [(None, None)],
    )


def test_forest_learns_synthetic_decision_rule():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(1500, 4)), np.ones((1500, 5))])
    labels = (features[:, 0] > 0).astype(np.int64) + (features[:, 1] > 0.5)
    votes = trees.forest_votes(features, labels[:1000], 0, range(30))
    assert (votes.sum(axis=1) == 30).all()
    assert np.mean(votes[1000:].argmax(axis=1) == labels[1000:]) > 0.97


def test_single_feature_tree_matches_nearest_neighbor_in_bootstrap_sample():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 1))
    labels = rng.integers(3, size=100)
    sampled_indices = np.flatnonzero(
        np.random.default_rng([2, 0]).multinomial(100, np.full(100, 0.01))
    )
    nearest_indices = sampled_indices[
        np.abs(values - values[sampled_indices, 0]).argmin(axis=1)
    ]
    votes = trees.forest_votes(values, labels, 2, [0])
    np.testing.assert_array_equal(votes.argmax(axis=1), labels[nearest_indices])


def test_forest_votes_are_independent_of_tree_batching():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 9))
    labels = rng.integers(3, size=200)
    batched_votes = sum(
        trees.forest_votes(features, labels, 42, tree_ids)
        for tree_ids in (range(3), [3], range(4, 10))
    )
    np.testing.assert_array_equal(
        trees.forest_votes(features, labels, 42, range(10)), batched_votes
    )
