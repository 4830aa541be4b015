"""Resumable pipeline that runs all five stages in order, from raw bars and news pages to strategy returns."""

from __future__ import annotations

import logging
import uuid
from functools import partial
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.numeric import sum_or_zero
from tickertone.jobs import (
    backtest_model,
    collect_news,
    join_sentiment,
    label_bars,
    score_news,
)
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings
from tickertone.models.splits import size_of_test_set
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.sources import files, news_pages
from tickertone.sources.csv_tables import read_csv, store_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import JOINED_DAYS

TABLE = "final_metrics"

_log = logging.getLogger(__name__)


def _run_stage(
    spark: SparkSession, output: str, stage: ModuleType, arguments: tuple, inputs: tuple
) -> str:
    """Run a stage unless its completion marker matches the current arguments and input versions.

    The marker is cleared before the stage starts and set after its last write, so an interrupted
    stage is never treated as complete. Returns a run id that changes each time the stage runs.
    """
    marker_path = join_path(output, "_stages", stage.TABLE)
    signature = repr((arguments, inputs))
    run_id, _, stored_signature = (files.read_text(spark, marker_path) or "").partition(
        "\n"
    )
    if stored_signature == signature:
        _log.info("Keeping the finished %s", stage.TABLE)
        return run_id
    _log.info("Writing %s", stage.TABLE)
    files.write_text(spark, marker_path, "")
    stage.run(spark, *arguments)
    run_id = uuid.uuid4().hex
    files.write_text(spark, marker_path, f"{run_id}\n{signature}")
    return run_id


def final_metrics(days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarise the joined table's coverage and each strategy's test-period return, with one row per symbol."""
    trade_date = F.col("trade_date")

    def final_return(strategy: str, equity_column: str) -> Column:
        return (
            F.max_by(equity_column, F.when(F.col("strategy") == strategy, trade_date))
            - 1.0
        )

    returns = ledger.groupBy("symbol").agg(
        final_return("base", "accum_buy_and_hold").alias("buy_and_hold_return"),
        final_return("base", "accum_strategy_returns_tc").alias("base_return_tc"),
        final_return("adjusted", "accum_strategy_returns_tc").alias(
            "adjusted_return_tc"
        ),
    )
    coverage = days.groupBy("symbol").agg(
        F.count("*").alias("joined_days"),
        F.min(trade_date).alias("first_date"),
        F.max(trade_date).alias("last_date"),
        F.count_if("existing_news").alias("news_days"),
        sum_or_zero(F.col("article_count")).alias("articles"),
        F.avg("sentiment_score").alias("mean_score"),
        size_of_test_set(F.count("*")).alias("test_days"),
    )
    return coverage.join(returns, "symbol", "left")


def run(
    spark: SparkSession,
    bars_location: str,
    pages_location: str,
    model_location: str,
    output: str,
    since: int = news_pages.SINCE,
    until: int = news_pages.UNTIL,
    lower: float = -TRADING_THRESHOLD,
    upper: float = TRADING_THRESHOLD,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run the stages that are not yet complete in ``output``, then write and return the final metrics.

    Changing an argument or input reruns the affected stage and its downstream stages, so changing
    the thresholds reruns only the last stage. A failed audit aborts the run before training.
    """
    labelled_path, articles_path, scored_path, joined_path, ledger_path = (
        join_path(output, stage.TABLE)
        for stage in (
            label_bars,
            collect_news,
            score_news,
            join_sentiment,
            backtest_model,
        )
    )
    bars_version, pages_version, model_version = (
        files.fingerprint(spark, path)
        for path in (bars_location, pages_location, model_location)
    )
    run_stage = partial(_run_stage, spark, output)
    label_run_id = run_stage(
        label_bars, (bars_location, output), inputs=(bars_version,)
    )
    collect_run_id = run_stage(
        collect_news, (pages_location, output, since, until), inputs=(pages_version,)
    )
    score_run_id = run_stage(
        score_news,
        (articles_path, model_location, output),
        inputs=(collect_run_id, model_version),
    )
    join_run_id = run_stage(
        join_sentiment,
        (labelled_path, scored_path, output),
        inputs=(label_run_id, score_run_id),
    )
    run_stage(
        backtest_model,
        (joined_path, output, float(lower), float(upper), settings),
        inputs=(join_run_id,),
    )
    metrics = final_metrics(
        read_csv(spark, joined_path, JOINED_DAYS), spark.read.parquet(ledger_path)
    )
    return store_csv(metrics, join_path(output, TABLE))
