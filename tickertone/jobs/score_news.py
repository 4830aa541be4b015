"""Stage 3: predict class probabilities and a label for every headline with a text model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.headline_classifier import HeadlineClassifier
from tickertone.models.text_models import TextModel, WordWeightModel, score_headlines
from tickertone.models.transformer import transformer_model
from tickertone.sources import files
from tickertone.sources.csv_tables import store_csv
from tickertone.sources.schemas import HEADLINES, SCORED_ARTICLES, WORD_WEIGHTS
from tickertone.sources.tables import read_table

TABLE = "scored_articles"


def load_text_model(spark: SparkSession, location: str) -> TextModel:
    """Load a model from an ONNX model folder, a saved headline classifier or a table of word weights."""
    file_names = files.list_names(spark, location)
    if "model.onnx" in file_names:
        return transformer_model(spark, location)
    if "stages" in file_names:
        return HeadlineClassifier.load(location)
    return WordWeightModel(read_table(spark, location, WORD_WEIGHTS))


def run(
    spark: SparkSession,
    articles_location: str,
    model: TextModel | str,
    output: str,
    symbol: str | None = None,
) -> DataFrame:
    """Score each article's title with ``model`` (an instance or a path), then write and return the scored table."""
    text_model = load_text_model(spark, model) if isinstance(model, str) else model
    scored = score_headlines(
        read_table(spark, articles_location, HEADLINES, symbol), text_model
    )
    return store_csv(
        scored.select(SCORED_ARTICLES.names), files.join_path(output, TABLE)
    )
