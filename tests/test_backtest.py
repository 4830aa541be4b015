import math

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, column, day
from tickertone.operators import backtest, evaluation, signals
from tickertone.sources.schemas import DOUBLE, INT, MODEL_SIGNALS, schema
from tickertone.sources.tables import create_local_dataframe


def signal_series(spark, predictions, **columns):
    ((name, values),) = columns.items()
    rows = [
        ("A", "m", day(n), *row)
        for n, row in enumerate(zip(predictions, values, strict=True))
    ]
    return create_local_dataframe(
        spark,
        rows,
        schema(MODEL_SIGNALS, **{name: INT if name == "barrier_label" else DOUBLE}),
    )


def test_ledger_and_summary_match_known_values(spark):
    ledger_df = backtest.build_ledger(
        signal_series(spark, [1, 1, 0, -1, 0], close_price=[100, 110, 99, 99, 108.9])
    )
    assert column(ledger_df, "accum_strategy_returns") == pytest.approx(
        [1.1, 0.99, 0.99, 0.9, 0.9]
    )
    assert column(ledger_df, "drawdown") == pytest.approx(
        [0, -0.1, -0.1, -2 / 11, -2 / 11]
    )
    summary = backtest.summarize(ledger_df).first()
    assert (
        summary.winning_trades,
        summary.losing_trades,
        summary.total_trades,
        summary.signal_changes,
    ) == (1, 2, 3, 4)
    assert summary.final_return_tc == pytest.approx(0.9 * math.exp(-0.004) - 1)
    assert summary.buy_and_hold_return == pytest.approx(0.089)
    assert summary.sharpe_ratio == pytest.approx(-4.083, abs=1e-3)


def test_summary_reports_total_loss(spark):
    summary = backtest.summarize(
        backtest.build_ledger(signal_series(spark, [1] * 4, close_price=[5, 6, 0, 7]))
    ).first()
    assert (summary.final_return, summary.max_drawdown, summary.sharpe_ratio) == (
        -1,
        -1,
        None,
    )


def test_flat_position_has_null_sharpe_ratio_and_no_losses(spark):
    summary = backtest.summarize(
        backtest.build_ledger(signal_series(spark, [0] * 3, close_price=[5, 0, 7]))
    ).first()
    assert (summary.final_return, summary.sharpe_ratio) == (0, None)
    assert (summary.win_rate, summary.win_loss_ratio) == (0, math.inf)


def test_single_row_series_is_dropped_or_raises_in_strict_mode(spark):
    single_row_df = signal_series(spark, [1], close_price=[5])
    assert backtest.build_ledger(single_row_df).isEmpty()
    with pytest.raises(PySparkException, match="at least two rows: A m"):
        backtest.build_ledger(single_row_df, strict=True).collect()


def test_override_uses_exclusive_thresholds_and_ignores_missing_scores(spark):
    scores = [-10, 10, -10.1, 10.1, 50, math.nan, None]
    adjusted_df = signals.with_override(
        signal_series(spark, [0, 0, 1, -1, 1, -1, 0], sentiment_score=scores)
    )
    assert column(adjusted_df, "adjusted_signal") == [0, 0, -1, 1, 1, -1, 0]
    assert sum(column(adjusted_df, "was_changed")) == 2


def test_classification_report_matches_known_values(spark):
    matrix_df = evaluation.confusion_matrix(
        signal_series(spark, [-1, 1, 1, 1, 1], barrier_label=[-1, -1, 0, 1, 1]), []
    )
    assert [row.signals for row in sorted(matrix_df.collect())] == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        2,
    ]
    assert_same_rows(
        evaluation.classification_report(matrix_df, []).select(
            "report_line", "f1_score", "support"
        ),
        [
            ("-1", 2 / 3, 2),
            ("0", 0.0, 1),
            ("1", 2 / 3, 2),
            ("accuracy", 3 / 5, 5),
            ("macro avg", 4 / 9, 5),
            ("weighted avg", 8 / 15, 5),
        ],
    )
