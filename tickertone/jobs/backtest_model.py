"""Stage 5: train the random forest and backtest its test-period signals with and without the sentiment override."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import validation
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings
from tickertone.operators import backtest, evaluation, signals
from tickertone.operators.series import BY_SYMBOL
from tickertone.operators.signals import REPORT_THRESHOLD, TRADING_THRESHOLD
from tickertone.session import run_concurrently
from tickertone.sources.csv_tables import store_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import BAR_KEY
from tickertone.sources.stock_files import read_joined_days
from tickertone.sources.tables import store_parquet

TABLE = "ledger"
PREDICTIONS = "predictions"

BY_STRATEGY = BY_SYMBOL.by("strategy")


def train_and_backtest(
    days: DataFrame,
    output: str,
    lower: float = -TRADING_THRESHOLD,
    upper: float = TRADING_THRESHOLD,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the model and write its test predictions, the ``base`` and ``adjusted`` strategy ledgers, and reports.

    Returns the stored ledger.
    """
    model, test_set = validation.fit_on_earlier_days(days, settings)
    output_columns = [
        *BAR_KEY,
        "barrier_label",
        "close_price",
        "sentiment_score",
        "predicted_signal",
    ]
    predictions = store_parquet(
        model.predict(test_set).select(output_columns), join_path(output, PREDICTIONS)
    )
    threshold_pairs = sorted(
        {
            (-float(REPORT_THRESHOLD), float(REPORT_THRESHOLD)),
            (float(lower), float(upper)),
        }
    )

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return store_csv(df, join_path(output, "reports", name))

    def write_ledger() -> DataFrame:
        strategies = signals.explode_strategy_variants(
            backtest.with_market_returns(predictions, BY_SYMBOL), lower, upper
        )
        ledger = store_parquet(
            backtest.simulate_trades(strategies, BY_STRATEGY), join_path(output, TABLE)
        )
        write_report("backtest_metrics", backtest.summarize(ledger, BY_STRATEGY))
        return ledger

    def write_accuracy_reports() -> None:
        strategies = signals.explode_strategy_variants(
            predictions, -REPORT_THRESHOLD, REPORT_THRESHOLD
        )
        matrix = write_report(
            "confusion_matrix", evaluation.confusion_matrix(strategies, ["strategy"])
        )
        write_report(
            "classification_report",
            evaluation.classification_report(matrix, ["strategy"]),
        )

    write_tasks = [
        write_ledger,
        write_accuracy_reports,
        lambda: write_report(
            "override_changes",
            signals.override_counts(predictions, threshold_pairs, keys=()),
        ),
        lambda: write_report(
            "feature_importances", model.importances(days.sparkSession).coalesce(1)
        ),
    ]
    return run_concurrently(days.sparkSession, write_tasks)[0]


def run(
    spark: SparkSession,
    joined_location: str,
    output: str,
    lower: float = -TRADING_THRESHOLD,
    upper: float = TRADING_THRESHOLD,
    settings: ForestSettings = DEFAULT_FOREST,
    symbol: str | None = None,
) -> DataFrame:
    """Run ``train_and_backtest`` on the stage 4 table, or on the joined file for a single ``symbol``."""
    return train_and_backtest(
        read_joined_days(spark, joined_location, symbol), output, lower, upper, settings
    )
