"""Integration tests for the five pipeline stages, including CLI runs and reruns after failures."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from tests.support import assert_same_rows, command, expected_rows
from tickertone.jobs import (
    all_stages,
    backtest_model,
    collect_news,
    join_sentiment,
    label_bars,
    score_news,
)
from tickertone.operators.audit import AuditError
from tickertone.plans.catalog import equivalent_sql
from tickertone.sources.csv_tables import write_csv
from tickertone.sources.schemas import JOINED_DAYS
from tickertone.sources.tables import load, read_table

STAGES = (label_bars, collect_news, score_news, join_sentiment, backtest_model)

PAGE_ARTICLES_WITH_LOGITS_SQL = f"""
    WITH articles AS ({equivalent_sql("news_collection_job")})
    SELECT *, NULL::TIMESTAMPTZ AS fetched_at, (
        SELECT [coalesce(sum(positive_weight), 0), coalesce(sum(negative_weight), 0), coalesce(sum(neutral_weight), 0)]
        FROM unnest(regexp_extract_all(title, '[A-Za-z]+')) found(text) JOIN word_weights ON word = lower(text)
    ) AS logits
    FROM articles WHERE title IS NOT NULL
"""
COVERAGE_SQL = f"""
    WITH days AS ({equivalent_sql("ticker_sentiment_job")})
    SELECT symbol, count(*), min(trade_date), max(trade_date), count(article_count),
        coalesce(sum(article_count), 0)::BIGINT, avg(sentiment_score), (3 * count(*) + 9) // 10
    FROM days GROUP BY symbol
"""


def input_locations(data_dir):
    return [
        str(data_dir / f"{name}.parquet")
        for name in ("price_bars", "news_pages", "word_weights")
    ]


def stored_files(output_dir):
    return {
        stage.TABLE: sorted((output_dir / stage.TABLE).glob("part-*"))
        for stage in STAGES
    }


def get_rewritten_tables(files_before, output_dir):
    return [
        table
        for table, part_files in stored_files(output_dir).items()
        if part_files != files_before[table]
    ]


def read_report(spark, output_dir, name):
    return spark.read.csv(
        str(output_dir / "reports" / name), header=True, inferSchema=True
    )


def test_read_scored_articles_supports_csv_with_logits(spark, awkward_dir, tmp_path):
    write_csv(load(spark, str(awkward_dir), "news_articles"), str(tmp_path))
    scored_df = join_sentiment.read_scored_articles(spark, str(tmp_path))
    assert_same_rows(
        scored_df,
        expected_rows(awkward_dir, "scored_articles").select(scored_df.columns),
    )


def test_audit_counts_unparseable_values_as_violations(spark, tmp_path, capsys):
    # The first row of this synthetic export is malformed. Blanks and NaN in the second only count as missing.
    (tmp_path / "export.csv").write_text(
        "publish_date,existing_news,prob_neutral,prob_positive,prob_negative,total_comments,voted_label,"
        "article_count,label_distribution,majority_label,sentiment_score,day_type\n"
        "2024-01-02,True,x,y,z,,,minus,,,abc,News Day\n"
        '2024-01-03,True,NaN,"",,,,nan,,, ,News Day\n'
    )
    assert command(spark, "audit", "--table", tmp_path / "export.csv") == 1
    assert capsys.readouterr().err.endswith(
        "rules: score_range (1), article_count (1), probabilities (1)\n"
    )


def test_same_size_change_to_nested_input_file_reruns_stage(
    spark, awkward_dir, tmp_path
):
    prices_path = tmp_path / "bars" / "symbol=A" / "prices.csv"
    prices_path.parent.mkdir(parents=True)
    other_inputs = [
        str(awkward_dir / f"{name}.parquet") for name in ("news_pages", "word_weights")
    ]
    call_counts = []
    with mock.patch.object(label_bars, "run") as mock_run, mock.patch.object(
        collect_news, "run", side_effect=OSError
    ):
        for close in ("10.5", None, "99.5"):
            if close:
                prices_path.write_text(f"Date,Close\n2024-01-02,{close}\n")
            with pytest.raises(OSError):
                all_stages.run(
                    spark,
                    str(tmp_path / "bars"),
                    *other_inputs,
                    str(tmp_path / "output"),
                )
            call_counts.append(mock_run.call_count)
    assert call_counts == [1, 1, 2]
