"""Tests for single-stock CSV files in the format pandas writes. All prices and headlines are synthetic."""

import csv
import math

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, command, day
from tickertone.sources import stock_files

BAR_HEADER = "Date,Adj Close,Close,High,Low,Open,Volume,Label,SMA_20,SMA_50,EMA_20,Volatility_20,RSI,Momentum_10"
NEWS_COLUMNS = (
    "existing_news,prob_neutral,prob_positive,prob_negative,total_comments,voted_label,article_count,"
    "label_distribution,majority_label,sentiment_score,sentiment_interpretation,day_type"
)
BARS = f"""{BAR_HEADER}
2024-01-02,9.5,10.0,11.0,9.0,9.5,100,1,10.0,10.0,10.0,0.5,-inf,0.25
2024-01-03,9.5,10.5,11.0,9.0,9.5,200.0,-1.0,10.0,10.0,10.0,0.5,12.5,0.25
2024-01-04,9.5,11.0,11.0,9.0,9.5,300,0,10.0,10.0,10.0,0.5,inf,0.25
"""
NEWS = """,id,attributes.publishOn,attributes.commentCount,attributes.title,positive,negative,neutral,label
0,1,2024-01-02T09:00:00-05:00,17.0,"Up, ""strongly""
today",0.8,0.1,0.1,positive
1,2,2024-01-02T10:00:00-05:00,,,0.2,0.1,0.7,neutral
2,3,2024-01-04T10:00:00-05:00,2,Down,0.0,1.0,0.0,negative
"""


def write_joined_file(path, count="17.0", distribution="{'positive': 2, 'neutral': 1}"):
    lines = [f",publish_date,{BAR_HEADER.replace('Label', 'Signal')},{NEWS_COLUMNS}"]
    for i in range(1, 21):
        bar = f"{day(i)},{day(i)},9.5,{10 + i % 3},11,9,9.5,100,{i % 3 - 1}.0,10,10,10,0.5,inf,1"
        news_fields = f'True,0.1,0.8,0.1,{count},positive,3.0,"{distribution}",positive,63.0,text,News Day'
        lines.append(
            f"{i},{bar},{news_fields if i % 2 else 'False,,,,,,,,,0.0,,No News Day'}"
        )
    path.write_text("\n".join(lines) + "\n")
    return path


def test_join_stock_files_writes_expected_layout_and_overwrites_output(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(BARS)
    (tmp_path / "news.csv").write_text(NEWS)
    cli_args = [
        "--bars",
        tmp_path / "bars.csv",
        "--news",
        tmp_path / "news.csv",
        "--output",
        tmp_path,
    ]
    for symbol in ("OLD", "007"):
        assert command(spark, "join-stock-files", *cli_args, "--symbol", symbol) == 0
    (output_file,) = tmp_path.glob("joined_files/*/*.csv")
    header, *rows = csv.reader(output_file.read_text().splitlines())
    assert ",".join(header) == f"publish_date,{BAR_HEADER},{NEWS_COLUMNS}"
    indices = [
        header.index(name)
        for name in (
            "Date",
            "RSI",
            "existing_news",
            "total_comments",
            "label_distribution",
        )
    ]
    assert [[row[index] for index in indices] for row in rows] == [
        ["2024-01-02", "-inf", "True", "17.0", "{'neutral': 1, 'positive': 1}"],
        ["2024-01-03", "12.5", "False", "", ""],
        ["2024-01-04", "inf", "True", "2.0", "{'negative': 1}"],
    ]
    joined_df = stock_files.read_joined_days(spark, str(tmp_path / "joined_files"))
    assert_same_rows(
        joined_df.select(
            "symbol", "volume", "rsi", "label_distribution", "sentiment_score"
        ),
        [
            ("007", 100, -math.inf, '{"neutral":1,"positive":1}', 24.0),
            ("007", 200, 12.5, None, 0.0),
            ("007", 300, math.inf, '{"negative":1}', -100.0),
        ],
    )


def test_audit_and_backtest_accept_joined_file_with_symbol_option(spark, tmp_path):
    path = write_joined_file(tmp_path / "joined.csv")
    assert command(spark, "audit", "--table", path, "--symbol", "ABC") == 0
    assert (
        command(
            spark,
            "backtest-model",
            "--joined",
            path,
            "--symbol=ABC",
            "--output",
            tmp_path,
            "--trees=3",
        )
        == 0
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert_same_rows(
        ledger_df.groupBy("symbol", "strategy").count(),
        [("ABC", "base", 6), ("ABC", "adjusted", 6)],
    )


def test_missing_symbol_returns_usage_error(spark, tmp_path, capsys):
    assert (
        command(
            spark,
            "backtest-model",
            "--joined",
            write_joined_file(tmp_path / "joined.csv"),
            "--output",
            tmp_path,
        )
        == 2
    )
    assert "symbol" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("cells", "column"),
    [
        ({"count": "17.5"}, "total_comments"),
        ({"distribution": "exit()"}, "label_distribution"),
    ],
)
def test_parse_error_includes_column_name(spark, tmp_path, cells, column):
    df = stock_files.read_joined_days(
        spark, str(write_joined_file(tmp_path / "joined.csv", **cells)), "ABC"
    )
    with pytest.raises(PySparkException, match=f"{column} has the unreadable cell"):
        df.collect()


def test_partition_discovery_uses_far_fewer_tasks_than_directories(spark, tmp_path):
    sc = spark.sparkContext
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    num_symbols = 40 + 10 * sc.defaultParallelism
    for i in range(num_symbols):
        (tmp_path / f"symbol=S{i}").mkdir()
        write_joined_file(tmp_path / f"symbol=S{i}" / "joined.csv")
    sc.setLocalProperty("spark.jobGroup.id", "opening-stocks")
    try:
        df = stock_files.read_joined_days(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        df.groupBy("symbol").count(), [(f"S{i}", 20) for i in range(num_symbols)]
    )
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup("opening-stocks")
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        < num_symbols / 2
    )
    assert spark.conf.get(config_key, None) is None


@pytest.mark.parametrize(
    ("written", "read"),
    [
        (
            "{'negative': 10, 'neutral': 1, 'positive': 2}",
            '{"negative":10,"neutral":1,"positive":2}',
        ),
        ("{'positive': 2, 'neutral': 1}", '{"neutral":1,"positive":2}'),
        ("{'neutral': 0, 'positive': 02}", '{"positive":2}'),
        ("{'neutral': 1, 'neutral': 3, 'other': 4}", '{"neutral":3}'),
        ("{}", "{}"),
    ],
)
def test_label_distribution_is_normalized_to_canonical_json(
    spark, tmp_path, written, read
):
    df = stock_files.read_joined_days(
        spark,
        str(write_joined_file(tmp_path / "joined.csv", distribution=written)),
        "ABC",
    )
    assert {row.label_distribution for row in df.collect()} == {read, None}


@pytest.mark.parametrize(
    "written", ["{'neutral': 1,}", "{'neutral': 1'positive': 2}", "{'neutral': 1} "]
)
def test_rejects_malformed_label_distribution(spark, tmp_path, written):
    df = stock_files.read_joined_days(
        spark,
        str(write_joined_file(tmp_path / "joined.csv", distribution=written)),
        "ABC",
    )
    with pytest.raises(
        PySparkException, match="label_distribution has the unreadable cell"
    ):
        df.collect()


def test_writes_one_csv_per_symbol_without_checksum_files(spark, tmp_path):
    df = stock_files.read_joined_days(
        spark, str(write_joined_file(tmp_path / "joined.csv")), "ABC"
    )
    for _ in range(2):
        stock_files.write_joined_files(df, str(tmp_path / "stocks"))
    assert [path.suffix for path in (tmp_path / "stocks" / "symbol=ABC").iterdir()] == [
        ".csv"
    ]
    assert_same_rows(stock_files.read_joined_days(spark, str(tmp_path / "stocks")), df)
    df.write.parquet(str(tmp_path / "table"))
    assert list((tmp_path / "table").glob(".part-*.crc"))
