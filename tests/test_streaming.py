"""Each streaming query must converge to the batch result, regardless of micro-batch boundaries or restarts."""

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import FETCHED_AT, arrow_table
from tests.support import assert_same_rows
from tickertone.models.text_models import WordWeightModel
from tickertone.plans.catalog import equivalent_sql
from tickertone.sources.schemas import LANDED_TABLES
from tickertone.sources.tables import load, read_stream
from tickertone.streaming import news, prices, strategies

LATEST_INDICATORS_SQL = f"""
    WITH indicators AS ({equivalent_sql("technical_indicators")})
    SELECT indicators.*, close_price, count(*) OVER (PARTITION BY symbol) AS bars
    FROM indicators JOIN price_bars USING (symbol, trade_date)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

STREAMS = {
    "stream_page_scoring": lambda stream, table, output: news.scored_articles(
        stream("news_pages"), WordWeightModel(table("word_weights")), output
    ),
    "stream_daily_sentiment": lambda stream, _, output: news.daily_sentiment(
        stream("news_articles"), output
    ),
    "stream_article_versions": lambda stream, _, output: news.article_versions(
        stream("news_articles"), output
    ),
    "stream_sentiment_alerts": lambda stream, _, output: news.sentiment_alerts(
        stream("news_articles"), output
    ),
    "stream_news_bursts": lambda stream, _, output: news.news_bursts(
        stream("news_articles"), output
    ),
    "stream_session_bars": lambda stream, _, output: prices.session_bars(
        stream("intraday_bars"), output
    ),
    "stream_latest_indicators": lambda stream, table, output: prices.latest_indicators(
        table("price_bars"), stream("bar_revisions"), output
    ),
    "stream_signal_override": lambda stream, _, output: strategies.adjusted_signals(
        stream("model_signals"), stream("news_articles"), output
    ),
    "stream_strategy_equity": lambda stream, table, output: strategies.strategy_equity(
        stream("model_signals"), table("price_bars"), output
    ),
}


def land_and_read_stream(spark, landing_dir, name, part_id, rows):
    """Write a part file to the table's landing directory if it does not exist, and read the directory as a stream."""
    path = landing_dir / name / f"{part_id}.parquet"
    path.parent.mkdir(exist_ok=True)
    if not path.exists():
        pq.write_table(arrow_table(name, rows), path)
    return read_stream(spark, str(path.parent), LANDED_TABLES[name])


def articles_at(publish_times, logits):
    return [
        (1, "A", f"2024-01-02T{time}:00Z", None, None, None, logits, FETCHED_AT)
        for time in publish_times
    ]


def test_late_article_merges_two_bursts(spark, tmp_path):
    def run_batch(part_id, times):
        stream = land_and_read_stream(
            spark,
            tmp_path,
            "news_articles",
            part_id,
            articles_at(times, [1.0, 0.0, 0.0]),
        )
        return (
            news.news_bursts(stream, str(tmp_path)).final_rows().select("article_count")
        )

    assert_same_rows(
        run_batch(0, ["09:00", "09:30", "10:00", "12:00", "12:00", "13:00", "14:01"]),
        [(3,), (3,)],
    )
    assert_same_rows(run_batch(1, ["11:00"]), [(7,)])


def test_running_stream_retracts_alert_invalidated_by_later_news(spark, tmp_path):
    stream = land_and_read_stream(
        spark, tmp_path, "news_articles", 0, articles_at(["09:00"] * 3, [9.0, 0.0, 0.0])
    )
    alert_stream = news.sentiment_alerts(
        stream, str(tmp_path), interval="200 milliseconds"
    )
    try:
        alert_stream.query.processAllAvailable()
        assert_same_rows(alert_stream.table.read().select("side"), [("buy",)] * 6)
        negative_df = spark.createDataFrame(
            arrow_table("news_articles", articles_at(["09:30"] * 3, [0.0, 9.0, 0.0]))
        )
        negative_df.coalesce(1).write.parquet(
            str(tmp_path / "news_articles"), mode="append"
        )
        alert_stream.query.processAllAvailable()
        assert alert_stream.table.read().isEmpty()
    finally:
        alert_stream.query.stop()
