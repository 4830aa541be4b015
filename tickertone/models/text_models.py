"""Pluggable three-class text models for scoring headlines."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickertone.functions.numeric import sum_or_zero
from tickertone.functions.sentiment import CLASSES
from tickertone.functions.text import words
from tickertone.operators.sentiment import with_probabilities
from tickertone.session import repartition_for_compute
from tickertone.sources.schemas import LOGITS, WORD_WEIGHTS

_WEIGHT_COLUMNS = [f"{name}_weight" for name in CLASSES]
_WORDS_PER_BUCKET = 2


class TextModel(Protocol):
    """Interface for models that compute logits for headlines."""

    def with_logits(self, articles: DataFrame) -> DataFrame:
        """Add ``logits`` for ``title``, in the order positive, negative, neutral; null for a null title."""


def score_headlines(articles: DataFrame, model: TextModel) -> DataFrame:
    """Add the class probabilities and label that ``model`` predicts for each title. Existing logits are ignored.

    Models may use joins or aggregations, so streams must always be scored per micro-batch.
    """
    if articles.isStreaming:
        raise ValueError(
            "score a stream batch by batch, as streaming.news.scored_articles does"
        )
    return with_probabilities(model.with_logits(articles.drop("logits"))).drop("logits")


def _distinct_titles(articles: DataFrame) -> DataFrame:
    return articles.select("title").dropna().distinct()


def _join_logits(articles: DataFrame, title_logits: DataFrame) -> DataFrame:
    """Join logits back to the articles, using a hash of the title as the join key.

    This avoids shuffling text on the scored side. It also forces a separate shuffle for that side,
    which adaptive query execution needs in order to split partitions skewed by very common titles.
    """
    digest = F.unhex(F.sha2("title", 256)).alias("_title_digest")
    joined = articles.select("*", digest).join(
        title_logits.select(digest, "logits"), "_title_digest", "left"
    )
    return joined.drop("_title_digest")


class WordWeightModel:
    """A linear bag-of-words model: each class's logit is the sum of its weights for the words in the title.

    A vocabulary of at most ``inline_limit`` words is inlined in the query plan to avoid a shuffle.
    A larger one is joined to the tokenized distinct titles, which gives the same result.
    """

    def __init__(self, weights: DataFrame, inline_limit: int = 20_000):
        self._weights = weights.select(WORD_WEIGHTS.names)
        vocabulary = self._weights.take(inline_limit + 1)
        self._vocabulary = vocabulary if len(vocabulary) <= inline_limit else None

    def with_logits(self, articles: DataFrame) -> DataFrame:
        """Add the summed weights of each title's words as ``logits``."""
        title = F.col("title")
        if self._vocabulary is not None:
            return articles.withColumn(
                "logits", self._summed_weights(title, self._vocabulary)
            )
        title_logits = (
            _distinct_titles(articles)
            .select(title, F.explode_outer(words(title)).alias("word"))
            .join(self._weights, "word", "left")
            .groupBy(title)
            .agg(
                F.array([sum_or_zero(F.col(name)) for name in _WEIGHT_COLUMNS]).alias(
                    "logits"
                )
            )
        )
        return _join_logits(articles, title_logits)

    @staticmethod
    def _summed_weights(title: Column, vocabulary: Sequence[Row]) -> Column:
        # Spark map lookups are linear scans, so hash the vocabulary into many small buckets.
        buckets = [{} for _ in range(len(vocabulary) // _WORDS_PER_BUCKET + 1)]
        for word, *weights in vocabulary:
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = weights
        lookup_table = F.from_json(
            F.lit(json.dumps(buckets)), "array<map<string, array<double>>>"
        )
        matched_weights = F.array_compact(
            F.transform(
                words(title),
                lambda word: F.try_element_at(
                    F.get(lookup_table, (F.crc32(word) % len(buckets)).cast("int")),
                    word,
                ),
            )
        )
        class_indices = range(len(CLASSES))
        return F.aggregate(
            matched_weights,
            F.lit([0.0] * len(CLASSES)),
            lambda acc, weights: F.array([acc[c] + weights[c] for c in class_indices]),
        )


class BatchFunctionModel:
    """Adapter that runs any Python model on Arrow batches of distinct titles.

    ``make_predict_fn`` is called once per Python worker. It returns a function that maps an array
    of ``n`` titles to an ``(n, 3)`` array of logits.
    """

    def __init__(
        self,
        make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
        batch_size: int = 1024,
    ):
        self._predict = predict_batch_udf(
            make_predict_fn, return_type=LOGITS, batch_size=batch_size
        )

    def with_logits(self, articles: DataFrame) -> DataFrame:
        """Add the model's ``logits``. Inference dominates the cost, so titles are deduplicated before scoring."""
        titles = repartition_for_compute(_distinct_titles(articles), "title")
        return _join_logits(
            articles, titles.withColumn("logits", self._predict("title"))
        )
