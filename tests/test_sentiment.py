import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, sorted_rows
from tickertone.functions import dates, numeric, text
from tickertone.operators import alignment, sentiment
from tickertone.sources.schemas import DATE, SCORED_ARTICLES, TEXT, schema
from tickertone.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def news_days(spark):
    articles = [
        (2, 0.75, 0.125, 0.125, "positive"),
        (2, 0.25, 0.5, 0.25, "negative"),
        (4, 0.25, 0.25, 0.5, "neutral"),
        (5, 0.0, 1.0, 0.0, "negative"),
        (6, 1.0, 0.0, 0.0, "positive"),
        (8, 0.75, 0.0, 0.25, "positive"),
        (8, 0.25, 0.0, 0.75, "neutral"),
        (9, None, None, None, None),
    ]
    rows = [
        (1, "A", f"{day(n)}T23:30:00-05:00", "", None, *scores)
        for n, *scores in articles
    ]
    return sentiment.daily_sentiment_with_description(
        create_local_dataframe(spark, rows, SCORED_ARTICLES)
    )


def evaluate(spark, column_fn, values):
    df = create_local_dataframe(
        spark, [(value,) for value in values], schema(value=TEXT)
    )
    results = dict(sorted_rows(df.select("value", column_fn(F.col("value")))))
    return [results[value] for value in values]


def test_daily_sentiment_scores_labels_and_descriptions(news_days):
    text_columns = ["voted_label", "majority_label", "sentiment_interpretation"]
    assert_same_rows(
        news_days.select(
            "publish_date", "prob_negative", "sentiment_score", *text_columns
        ),
        [
            (
                day(2),
                0.312,
                15.3,
                "tie:negative,positive",
                "positive",
                "15.3% Positive, 84.7% Neutral",
            ),
            (day(4), 0.25, 0.0, "neutral", "neutral", "100% Neutral"),
            (day(5), 1.0, -100.0, "negative", "negative", "100% Negative"),
            (day(6), 0.0, 100.0, "positive", "positive", "100% Positive"),
            (
                day(8),
                0.0,
                25.0,
                "tie:neutral,positive",
                "neutral",
                "25.0% Positive, 75.0% Neutral",
            ),
        ],
    )


def test_join_keeps_overlapping_date_range_and_drops_unmatched_news(spark, news_days):
    bars = [("A", day(n)) for n in (-2, 2, 3, 4, 5, 8, 9)] + [("a", day(4))]
    aligned_df = alignment.align_days(
        create_local_dataframe(spark, bars, schema(symbol=TEXT, trade_date=DATE)),
        news_days,
    )
    assert_same_rows(
        alignment.joined_days(aligned_df).select(
            "trade_date", "day_type", "sentiment_score", "label_distribution"
        ),
        [
            (day(2), "News Day", 15.3, '{"negative":1,"positive":1}'),
            (day(3), "No News Day", 0.0, None),
            (day(4), "News Day", 0.0, '{"neutral":1}'),
            (day(5), "News Day", -100.0, '{"negative":1}'),
            (day(8), "News Day", 25.0, '{"neutral":1,"positive":1}'),
        ],
    )


def test_round_half_even_scales_before_rounding_like_numpy(spark):
    rounded = (
        spark.range(2001)
        .select(numeric.round_half_even(F.col("id") / 2000, 3))
        .toArrow()[0]
        .to_numpy()
    )
    np.testing.assert_array_equal(rounded, np.round(np.arange(2001) / 2000, 3))


def test_publish_date_is_parsed_without_timezone_conversion(spark):
    timestamps = [
        "2024-01-05T23:30:00-05:00",
        "2024-01-05 noon",
        "2024-1-5",
        "2023-02-29",
        "0000-01-01",
        "２０２４-01-05",
    ]
    assert evaluate(spark, dates.written_date, timestamps) == [
        day(5),
        day(5),
        None,
        None,
        None,
        None,
    ]


def test_iso_instant_requires_exact_timestamp_format(spark):
    malformed = [
        "T24:00:00Z",
        "T10:00:60Z",
        "T10:00:00",
        "T10:00:00.5Z",
        "T10:00:00+01:60",
        "T10:00:00Z\n",
    ]
    parsed = evaluate(
        spark,
        dates.iso_instant,
        [f"2024-01-05{suffix}" for suffix in ["T23:30:00-05:00", *malformed]],
    )
    assert parsed == [dt.datetime(2024, 1, 6, 4, 30)] + [None] * len(malformed)


def test_tokenization_keeps_only_ascii_letters(spark):
    titles = ["Q3 Profit-BEATS", "\N{KELVIN SIGN}elvin Östmirra", "", None]
    assert evaluate(spark, text.words, titles) == [
        ["q", "profit", "beats"],
        ["elvin", "stmirra"],
        [],
        None,
    ]
