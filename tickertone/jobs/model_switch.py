"""Resumable backfill that rescores stored news with a different text model.

A store contains ``scored_articles``, partitioned by chunk, and ``daily_sentiment``. Each additional model gets the
same two tables in its own directory under ``models``, named by the fingerprint of its files. Chunks are rescored
independently and the daily table is written last, so only that table's presence marks a backfill as complete.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.trading import HOLD, override_signal
from tickertone.jobs.score_news import load_text_model
from tickertone.models.text_models import TextModel, score_headlines
from tickertone.operators import sentiment
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.session import run_concurrently
from tickertone.sources import files
from tickertone.sources.files import join_path
from tickertone.sources.schemas import NEWS_DAY_KEY, SCORED_ARTICLES, TEXT, schema
from tickertone.sources.tables import store_parquet

ARTICLES = "scored_articles"
DAYS = "daily_sentiment"
RESCORED_ARTICLES = schema(SCORED_ARTICLES, previous_label=TEXT)
CHUNKS = 8


def _has_success_marker(spark: SparkSession, location: str) -> bool:
    return "_SUCCESS" in files.list_names(spark, location)


def store_scored_news(scored: DataFrame, store: str, chunks: int = CHUNKS) -> None:
    """Write scored articles and their daily sentiment, skipping any table that is already complete.

    Articles are split into ``chunks`` partitions, so an interrupted backfill loses work on at most a few of them.
    Partitioning is by title hash, so a model that deduplicates titles scores each one only once.
    """
    spark = scored.sparkSession
    location = join_path(store, ARTICLES)
    if not _has_success_marker(spark, location):
        files.require_replaceable(spark, location, ".parquet", partitioned_by="chunk")
        chunked = scored.select(
            *SCORED_ARTICLES.names,
            F.pmod(F.xxhash64("title"), F.lit(chunks)).alias("chunk"),
        )
        chunked.write.parquet(location, "overwrite", "chunk")
    if not _has_success_marker(spark, join_path(store, DAYS)):
        stored = spark.read.schema(SCORED_ARTICLES).parquet(location)
        store_parquet(sentiment.daily_sentiment(stored), join_path(store, DAYS))


class ModelSwitch:
    """Rescores a store's history with the text model at a given location, without modifying the source tables."""

    def __init__(self, spark: SparkSession, store: str, model: str):
        if not _has_success_marker(spark, join_path(store, DAYS)):
            raise FileNotFoundError(f"{store} holds no stored news")
        if not (fingerprint := files.fingerprint(spark, model)):
            raise FileNotFoundError(model)
        self._spark = spark
        self._store = store
        self._model = model
        self.location = join_path(
            store, "models", hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]
        )

    def is_finished(self) -> bool:
        """Return whether every article has been rescored and the daily sentiment rebuilt."""
        return _has_success_marker(self._spark, join_path(self.location, DAYS))

    def run(self) -> DataFrame:
        """Rescore this model's pending chunks, rebuild the daily sentiment, and return :meth:`changes`."""
        if not self.is_finished():
            names = files.list_names(self._spark, join_path(self._store, ARTICLES))
            rescore = partial(self._rescore, load_text_model(self._spark, self._model))
            run_concurrently(
                self._spark,
                [partial(rescore, name) for name in names if not files.is_hidden(name)],
            )
            relabelled_count = F.count_if(
                F.col("sentiment_label") != F.col("previous_label")
            ).alias("relabelled_count")
            daily_scores = sentiment.with_daily_score(
                sentiment.daily_totals(self._rescored_so_far(), relabelled_count)
            )
            output_columns = [
                *NEWS_DAY_KEY,
                *sentiment.SCORE_COLUMNS,
                "relabelled_count",
            ]
            store_parquet(
                daily_scores.select(output_columns), join_path(self.location, DAYS)
            )
        return self.changes()

    def articles(self) -> DataFrame:
        """Return all articles with this model's scores and their ``previous_label``."""
        self._require_finished()
        return self._rescored_so_far()

    def changes(
        self, lower: float = -TRADING_THRESHOLD, upper: float = TRADING_THRESHOLD
    ) -> DataFrame:
        """Compare the old and new article count, score and override for each day with news under either model."""
        self._require_finished()

        def read_daily(location: str, prefix: str) -> DataFrame:
            column_mapping = {
                "article_count": f"{prefix}_count",
                "sentiment_score": f"{prefix}_score",
            }
            return self._spark.read.parquet(
                join_path(location, DAYS)
            ).withColumnsRenamed(column_mapping)

        def override(prefix: str) -> Column:
            return override_signal(
                F.lit(HOLD), F.col(f"{prefix}_score"), lower, upper
            ).alias(f"{prefix}_override")

        metrics = [
            "old_count",
            "new_count",
            "relabelled_count",
            "old_score",
            "new_score",
        ]
        joined = read_daily(self._store, "old").join(
            read_daily(self.location, "new"), NEWS_DAY_KEY, "full"
        )
        return (
            joined.select(*NEWS_DAY_KEY, *metrics)
            .fillna(0, metrics)
            .select("*", override("old"), override("new"))
        )

    def _rescore(self, model: TextModel, chunk: str) -> None:
        if not _has_success_marker(
            self._spark, target_path := join_path(self.location, ARTICLES, chunk)
        ):
            stored = self._spark.read.schema(SCORED_ARTICLES).parquet(
                join_path(self._store, ARTICLES, chunk)
            )
            rescored = score_headlines(
                stored.withColumnRenamed("sentiment_label", "previous_label"), model
            )
            store_parquet(rescored.select(RESCORED_ARTICLES.names), target_path)

    def _rescored_so_far(self) -> DataFrame:
        location = join_path(self.location, ARTICLES)
        chunk_paths = [
            join_path(location, name)
            for name in files.list_names(self._spark, location)
        ]
        return self._spark.read.schema(RESCORED_ARTICLES).parquet(*chunk_paths)

    def _require_finished(self) -> None:
        if not self.is_finished():
            raise FileNotFoundError(f"{self.location} holds no finished rescoring")
