"""A headline sentiment classifier trained on human labels, for use when no pretrained model is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CLASSES
from tickertone.functions.text import words

# Every fifth article ID is held out to measure accuracy.
HOLDOUT_MODULUS = 5

_HASHED_TERMS = 1 << 18
# Classes unseen in training get the max logit minus this penalty, so their probability underflows to exactly 0.
_ABSENT_CLASS_PENALTY = 1_000.0


def split_labels(labels: DataFrame) -> DataFrame:
    """Filter to rows with a title and a valid human label, and set ``split_name`` to ``train`` or ``holdout``."""
    is_held_out = F.col("article_id") % HOLDOUT_MODULUS == 0
    valid_labels = labels.filter(
        F.col("title").isNotNull() & F.col("human_label").isin(*CLASSES)
    )
    return valid_labels.withColumn(
        "split_name", F.when(is_held_out, "holdout").otherwise("train")
    )


def _with_terms(df: DataFrame) -> DataFrame:
    """Add each title's distinct unigrams and bigrams. The bigrams capture negation."""
    tokens = F.col("_words")
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    return df.withColumn("_words", words(F.coalesce("title", F.lit("")))).withColumn(
        "_terms", F.array_union(tokens, bigrams)
    )


@dataclass(frozen=True)
class HeadlineClassifier:
    """Naive Bayes over hashed terms. Training takes a single aggregation, and the model size is fixed."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train: DataFrame) -> HeadlineClassifier:
        """Train a classifier to predict ``human_label`` from ``title``."""
        stages = [
            StringIndexer(
                inputCol="human_label",
                outputCol="_class",
                stringOrderType="alphabetAsc",
            ),
            HashingTF(
                inputCol="_terms", outputCol="_counts", numFeatures=_HASHED_TERMS
            ),
            NaiveBayes(
                featuresCol="_counts",
                labelCol="_class",
                rawPredictionCol="_scores",
                probabilityCol="",
                predictionCol="",
                smoothing=0.1,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(_with_terms(train)))

    def with_logits(self, articles: DataFrame) -> DataFrame:
        """Add each title's log likelihoods as ``logits``."""
        indexer, *scoring_stages = self.pipeline.stages
        seen_classes = indexer.labels
        scores = F.col("_scores")
        logits = [
            (
                scores[seen_classes.index(name)]
                if name in seen_classes
                else F.array_max(scores) - _ABSENT_CLASS_PENALTY
            )
            for name in CLASSES
        ]
        return (
            PipelineModel(scoring_stages)
            .transform(_with_terms(articles))
            .withColumn("_scores", vector_to_array(scores))
            .select(
                *articles.columns,
                F.when(F.col("title").isNotNull(), F.array(logits)).alias("logits"),
            )
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> HeadlineClassifier:
        """Load a saved model."""
        return cls(PipelineModel.load(path))
