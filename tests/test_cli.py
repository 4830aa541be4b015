"""Test that each CLI command runs its job and writes the expected table."""

import pytest

from tests.support import assert_same_rows, command, expected_rows
from tickertone import cli
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.schemas import LANDED_TABLES

KEYED_TABLE_COMMANDS = {
    "downloaded_bars": "ingest-bars --lines {bar_lines}",
    "price_history": "merge-revisions --bars {price_bars} --revisions {bar_revisions}",
    "current_labels": "refresh-labels --bars {price_bars} --revisions {bar_revisions}",
    "current_articles": "merge-pages --articles {news_articles} --pages {news_pages}",
    "daily_totals": "refresh-sentiment --news {news_articles} --batch monday",
    "live_scored_articles": "stream-scored-articles --pages {news_pages} --model {word_weights}",
    "live_daily_sentiment": "stream-daily-sentiment --articles {news_articles} --files-per-batch 1",
    "live_article_versions": "stream-article-versions --articles {news_articles}",
    "live_alerts": "stream-alerts --articles {news_articles}",
    "live_bursts": "stream-bursts --articles {news_articles}",
    "live_indicators": "stream-indicators --bars {price_bars} --revisions {bar_revisions}",
    "live_session_bars": "stream-session-bars --intraday {intraday_bars}",
    "live_adjusted_signals": "stream-adjusted-signals --signals {model_signals} --articles {news_articles}",
    "live_equity": "stream-equity --signals {model_signals} --bars {price_bars}",
}


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    paths = {name: awkward_dir / f"{name}.parquet" for name in LANDED_TABLES} | {
        "data": awkward_dir,
        "out": tmp_path,
    }
    return lambda line: command(spark, *[arg.format(**paths) for arg in line.split()])


@pytest.mark.parametrize("table", KEYED_TABLE_COMMANDS)
def test_command_writes_readable_keyed_table(spark, run, tmp_path, table):
    assert run(KEYED_TABLE_COMMANDS[table] + " --output {out}") == 0
    assert not KeyedTable.open(spark, str(tmp_path / table)).read().isEmpty()


@pytest.mark.parametrize(
    ("line", "table", "query"),
    [
        (
            "import-exports --exports {team_exports} --output {out}",
            "imported_days",
            "import_team_exports",
        ),
        (
            "query --name date_bounds --data {data} --save-to {out}/bounds",
            "bounds",
            "date_bounds",
        ),
        (
            "append-news --articles {news_articles} --pages {news_pages} --batch monday --output {out}",
            "article_batches",
            "union_news_batches",
        ),
    ],
)
def test_command_writes_parquet_table(
    spark, run, awkward_dir, tmp_path, line, table, query
):
    assert run(line) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / table)).drop("delivery"),
        expected_rows(awkward_dir, query),
    )


def test_stage_and_model_commands_run_in_sequence(spark, run, tmp_path):
    commands = [
        "train-headlines --labels {headline_labels} --output {out}",
        "label-bars --bars {price_bars} --output {out} --horizon 5 --upper-barrier 0.03",
        "collect-news --pages {news_pages} --output {out} --since 0",
        "score-news --articles {out}/articles --model {out}/headline_model --output {out}",
        "join-sentiment --bars {out}/labelled_bars --news {out}/scored_articles --output {out}",
        "backtest-model --joined {out}/joined_days --output {out} --lower -5 --upper 40 --trees 3",
        "train-signals --joined {out}/joined_days --model {out}/forest --trees 3",
        "score-latest --bars {price_bars} --news {out}/scored_articles --model {out}/forest --output {out}",
    ]
    assert [run(line) for line in commands] == [0] * len(commands)
    assert not spark.read.parquet(str(tmp_path / "ledger")).isEmpty()
    assert not spark.read.parquet(str(tmp_path / "latest_signals")).isEmpty()


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--bars {model_signals}", "close_price"),
        ("--bars {out}/absent", "does not exist"),
        ("--bars {price_bars} --horizon 0", "horizon"),
    ],
)
def test_invalid_arguments_print_error_message(run, capsys, options, complaint):
    assert run("label-bars --output {out} " + options) == 2
    assert complaint in capsys.readouterr().err


def test_lists_queries_without_spark_session(capsys):
    assert cli.main(["queries"]) == 0
    assert "threshold_sweep" in capsys.readouterr().out
