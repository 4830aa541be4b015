"""An incremental update must match a full recompute from the merged inputs, even when interrupted and retried."""

import pytest

from tests.support import assert_same_rows, command
from tickertone.jobs.news_store import ARTICLE_KEY_COLUMNS, DailyTotals
from tickertone.models.text_models import WordWeightModel, score_headlines
from tickertone.operators import labels, sentiment
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.schemas import (
    ARTICLE_KEY,
    LABELLED_BARS,
    PRICE_BARS,
    SCORED_ARTICLES,
)
from tickertone.sources.tables import load, create_local_dataframe


class RecordingModel(WordWeightModel):
    """Test spy that records the headlines passed to it for scoring."""

    def with_logits(self, articles_df):
        self.asked = articles_df.select(*ARTICLE_KEY, "title").collect()
        return super().with_logits(articles_df)


def test_daily_totals_reflect_updated_redated_and_unscored_articles_after_missed_runs(
    spark, tmp_path
):
    def create_scored_df(*articles):
        """Create scored articles from (article ID, day of January, comment count, positive probability) tuples."""
        rows = [
            (
                article_id,
                "A",
                f"2024-01-0{day}",
                "title",
                comments,
                *((p, 1 - p, 0.0, "positive") if p else [None] * 4),
            )
            for article_id, day, comments, p in articles
        ]
        return create_local_dataframe(spark, rows, SCORED_ARTICLES)

    articles_table = KeyedTable(
        spark,
        str(tmp_path / "articles"),
        SCORED_ARTICLES,
        ARTICLE_KEY_COLUMNS,
        compact_after=2,
        buckets=1,
    )
    totals = DailyTotals(articles_table, str(tmp_path / "totals"))
    articles_table.upsert(
        create_scored_df(
            (1, 1, 5, 0.6),
            (2, 1, None, 0.7),
            (3, 2, 1, 0.8),
            (4, 3, 2, 0.9),
            (5, 4, 0, 0.6),
        )
    )
    totals.catch_up()
    articles_table.upsert(create_scored_df((1, 1, 9, 0.95), (3, 3, 1, 0.8)))
    articles_table.upsert(
        create_scored_df((4, 3, 2, None), (6, 5, 3, 0.7), (1, 1, 11, 0.65))
    )
    assert not totals.catch_up().isEmpty() and totals.catch_up().isEmpty()
    assert_same_rows(
        totals.daily_sentiment(), sentiment.daily_sentiment(articles_table.read())
    )
