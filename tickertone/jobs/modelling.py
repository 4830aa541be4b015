"""Jobs that fit models and persist the models, their inputs or their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CLASSES
from tickertone.models import splits, symbol_forests
from tickertone.models.features import PRICE_FEATURES, Scaler
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings, SignalModel
from tickertone.models.headline_classifier import HeadlineClassifier, split_labels
from tickertone.models.text_models import score_headlines
from tickertone.operators import indicators, signals
from tickertone.operators.bars import clean_bars
from tickertone.operators.sentiment import key_by_trade_date
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.session import run_concurrently
from tickertone.sources.csv_tables import write_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import BAR_KEY, DOUBLE, LONG, TEXT, schema
from tickertone.sources.tables import create_local_dataframe, store_parquet
from tickertone.sources.workspace import materialize

CLASSIFIED_HEADLINES = schema(
    article_id=LONG,
    title=TEXT,
    split_name=TEXT,
    human_label=TEXT,
    **dict.fromkeys(CLASSES, DOUBLE),
    sentiment_label=TEXT,
)


def scale_features(days: DataFrame, output: str) -> DataFrame:
    """Standardise the features of joined days using training set statistics, and write those statistics."""
    dataset = materialize(splits.chronological_split(days), "split")
    scaler = Scaler.fit(dataset.filter(splits.is_train()))
    write_csv(
        scaler.to_table(days.sparkSession).coalesce(1),
        join_path(output, "reports/feature_scaling"),
    )
    return scaler.transform(dataset, *BAR_KEY, "split_name", "barrier_label")


def train_symbol_forests(
    days: DataFrame, output: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train one random forest per symbol, write the signals and a test accuracy report, and return the signals."""
    predictions = symbol_forests.per_symbol_signals(
        splits.chronological_split(days), settings
    )
    stored = store_parquet(predictions, join_path(output, "symbol_signals"))
    write_csv(
        symbol_forests.accuracy_by_symbol(stored),
        join_path(output, "reports/symbol_accuracy"),
    )
    return stored


def train_signal_model(
    days: DataFrame, model_location: str, settings: ForestSettings = DEFAULT_FOREST
) -> None:
    """Fit the random forest on all joined days and save it to a new location."""
    train_set = materialize(
        days.select(*BAR_KEY, "barrier_label", *settings.features), "examples"
    )
    SignalModel.fit(train_set, settings).save(days.sparkSession, model_location)


def score_latest_bars(
    bars: DataFrame,
    news_days: DataFrame,
    model_location: str,
    output: str,
    lower: float = -TRADING_THRESHOLD,
    upper: float = TRADING_THRESHOLD,
) -> DataFrame:
    """Write and return a saved model's signal for each symbol's latest bar, if that bar has all price features."""
    latest_bars = (
        indicators.latest_indicators(clean_bars(bars))
        .dropna(subset=list(PRICE_FEATURES))
        .join(
            key_by_trade_date(news_days).withColumn("existing_news", F.lit(True)),
            BAR_KEY,
            "left",
        )
        .fillna({"sentiment_score": 0.0})
    )
    scored = signals.with_override(
        SignalModel.load(bars.sparkSession, model_location).predict(latest_bars),
        lower,
        upper,
    )
    output_columns = [
        *BAR_KEY,
        "close_price",
        "sentiment_score",
        "predicted_signal",
        "adjusted_signal",
    ]
    return store_parquet(
        scored.select(output_columns), join_path(output, "latest_signals")
    )


def train_headline_model(labels: DataFrame, output: str) -> HeadlineClassifier | None:
    """Train and save a headline classifier and report holdout accuracy. Return None if there are no training rows."""
    dataset = split_labels(labels)
    split_name = F.col("split_name")
    train_set = dataset.filter(split_name == "train")
    if train_set.isEmpty():
        return None
    model = HeadlineClassifier.fit(train_set)
    is_correct = (F.col("sentiment_label") == F.col("human_label")).cast("int")
    accuracy = score_headlines(dataset.filter(split_name == "holdout"), model).agg(
        F.count("*").alias("holdout_rows"), F.avg(is_correct).alias("holdout_accuracy")
    )
    run_concurrently(
        labels.sparkSession,
        [
            lambda: model.save(join_path(output, "headline_model")),
            lambda: write_csv(accuracy, join_path(output, "reports/holdout_accuracy")),
        ],
    )
    return model


def classify_headlines(
    labels: DataFrame, articles: DataFrame, output: str
) -> DataFrame:
    """Train a headline classifier and return every distinct headline with its prediction and human label."""
    model = train_headline_model(labels, output)
    if model is None:
        return create_local_dataframe(labels.sparkSession, [], CLASSIFIED_HEADLINES)
    headlines = (
        articles.select("article_id", "title")
        .dropna()
        .distinct()
        .join(split_labels(labels).drop("title"), "article_id", "left")
        .fillna({"split_name": "unlabelled"})
    )
    return score_headlines(headlines, model).select(CLASSIFIED_HEADLINES.names)
