"""Test approximate results against their error bounds, and iterative results against brute force."""

import math
import random
import statistics

import numpy as np
import pytest

from tests.awkward_tables import FETCHED_AT
from tests.support import assert_same_rows, expected_rows, create_landed_df
from tickertone.models.calibration import fit_temperature
from tickertone.operators import news_stats, risk
from tickertone.operators.ranking import exact_median
from tickertone.plans import inputs, news, strategies
from tickertone.sources.schemas import DOUBLE, LONG, schema
from tickertone.sources.tables import create_local_dataframe


def assert_rank(values, estimate, percentile, tolerance):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert 100 * np.mean(values < estimate - 1e-9) <= percentile + tolerance
    assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - tolerance


def test_score_quantile_rank_error_is_within_one_percent(spark, data_root):
    daily_pdf = expected_rows(data_root / "sf0.01", "daily_sentiment").to_pandas(
        date_as_object=False
    )
    estimates = news.approx_score_quantiles(spark, str(data_root / "sf0.01")).collect()
    assert len(estimates) == 7 * daily_pdf.publish_date.dt.year.nunique()
    for row in estimates:
        scores = daily_pdf.sentiment_score[
            daily_pdf.publish_date.dt.year == row.publish_year
        ]
        assert row.news_days == len(scores)
        assert_rank(scores, row.score, row.percent_point, 1)


def test_value_at_risk_rank_error_is_within_a_tenth_of_a_percent(spark, awkward_dir):
    ledger_pdf = expected_rows(awkward_dir, "backtest_ledger").to_pandas()
    positions_pdf = ledger_pdf[
        (ledger_pdf.predicted_signal != 0) & np.isfinite(ledger_pdf.strategy_returns_tc)
    ]
    estimates = strategies.approx_value_at_risk(spark, str(awkward_dir)).collect()
    assert len(estimates) == 3 * positions_pdf.model_name.nunique()
    for row in estimates:
        losses = -positions_pdf.strategy_returns_tc[
            positions_pdf.model_name == row.model_name
        ]
        assert row.position_days == len(losses)
        assert_rank(losses, row.value_at_risk, row.confidence, 0.1)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    articles_df = spark.range(120_000).selectExpr(
        "id AS article_id",
        "nullif(id % 1000, 0) AS author_id",
        "string(id % 7) AS symbol",
        "CASE WHEN id < 3 THEN '2023-12-31' WHEN id < 50000 THEN '2024-01-01' ELSE '2024-02-01' END AS published_at",
    )
    exact_counts = {
        "2023-12": (3, 2, 3),
        "2023": (3, 2, 3),
        "2024-01": (49_997, 999, 7),
        "2024-02": (70_000, 999, 7),
        "2024": (119_997, 999, 7),
        "all": (120_000, 999, 7),
    }
    coverage_df = news_stats.estimate_distinct_coverage(articles_df)
    estimates = {row.period_name: row for row in coverage_df.collect()}
    assert estimates.keys() == exact_counts.keys()
    for period, counts in exact_counts.items():
        assert estimates[period].article_rows == counts[0]
        assert estimates[period][2:] == pytest.approx(counts, rel=0.05)
    coverage_with_duplicates_df = news_stats.estimate_distinct_coverage(
        articles_df.union(articles_df).repartition(3)
    )
    assert_same_rows(
        coverage_with_duplicates_df.drop("article_rows"),
        coverage_df.drop("article_rows"),
    )


def test_sharpe_intervals_match_larger_reference_bootstrap(spark, awkward_dir):
    intervals = strategies.bootstrap_sharpe_interval(spark, str(awkward_dir)).toArrow()
    summary_pdf = expected_rows(awkward_dir, "backtest_summary").to_pandas()
    eligible_pdf = summary_pdf[
        summary_pdf.sharpe_ratio.notna() & (summary_pdf.total_trades >= 20)
    ]
    assert_same_rows(
        intervals.select(range(4)),
        eligible_pdf[intervals.column_names[:4]].itertuples(index=False),
    )
    ledger_groups = (
        expected_rows(awkward_dir, "backtest_ledger")
        .to_pandas()
        .groupby(["symbol", "model_name"])
    )
    for row in intervals.to_pylist():
        returns = ledger_groups.get_group(
            (row["symbol"], row["model_name"])
        ).strategy_returns.to_numpy()
        samples = np.random.default_rng(0).choice(returns, (20_000, len(returns))) - (
            1.02 ** (1 / 252) - 1
        )
        sharpe_ratios = (
            math.sqrt(252) * samples.mean(axis=1) / samples.std(axis=1, ddof=1)
        )
        assert 0.005 <= np.mean(sharpe_ratios < row["sharpe_low"]) <= 0.06
        assert 0.94 <= np.mean(sharpe_ratios < row["sharpe_high"]) <= 0.995
    assert_same_rows(
        risk.sharpe_intervals(inputs.ledger(spark, str(awkward_dir)).repartition(3)),
        intervals,
    )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_approximation_accuracy(spark, accuracy):
    rng = random.Random(2)
    sizes = (1, 2, 3, 4, 999, 5000)
    groups = {
        size: [rng.choice([0.25, rng.random(), rng.random()]) for _ in range(size)]
        for size in sizes
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, schema(size=LONG, value=DOUBLE))
    medians_df = exact_median(df, ["size"], "value", "median", accuracy)
    assert_same_rows(
        medians_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
        tolerance=1e-15,
    )


@pytest.mark.parametrize(
    ("logits", "temperatures"),
    [
        ([800.0, 0.0, -800.0], [0.1]),
        ([0.0, 800.0, 0.0], [10]),
        ([800.0] * 3, [1]),
        ([1.0, 2.0], []),
    ],
)
def test_fit_temperature_handles_edge_case_logits(spark, logits, temperatures):
    articles_df = create_landed_df(
        spark, "news_articles", [(1, "A", None, None, None, None, logits, FETCHED_AT)]
    )
    fits = fit_temperature(
        articles_df, create_landed_df(spark, "headline_labels", [(1, None, "positive")])
    ).collect()
    assert [fit.temperature for fit in fits] == temperatures
    assert all(0 <= fit.loss_after <= fit.loss_before <= 800 for fit in fits)
