from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.support import assert_same_rows, expected_rows, create_landed_df, run_sql
from tickertone.functions.sentiment import CLASSES
from tickertone.jobs import modelling, score_news
from tickertone.models import transformer
from tickertone.models.headline_classifier import HeadlineClassifier
from tickertone.models.text_models import (
    BatchFunctionModel,
    WordWeightModel,
    score_headlines,
)
from tickertone.sources.schemas import SCORED_ARTICLES, TEXT, schema
from tickertone.sources.tables import load, load_stream, create_local_dataframe

SPLIT_HEADLINES_SQL = """
    SELECT DISTINCT article_id, article.title,
        CASE WHEN human_label IS NULL THEN 'unlabelled' WHEN article_id % 5 = 0 THEN 'holdout' ELSE 'train' END,
        human_label
    FROM news_articles article LEFT JOIN (
        SELECT * FROM headline_labels WHERE title IS NOT NULL AND human_label IN ('positive', 'negative', 'neutral')
    ) USING (article_id)
    WHERE article.title IS NOT NULL
"""


def create_titles_df(spark, *titles):
    return create_local_dataframe(
        spark, [(title,) for title in titles], schema(title=TEXT)
    )


def test_scores_are_unchanged_when_vocabulary_exceeds_inline_limit(spark, awkward_dir):
    model = WordWeightModel(
        load(spark, str(awkward_dir), "word_weights"), inline_limit=2
    )
    scored_df = score_headlines(load(spark, str(awkward_dir), "news_articles"), model)
    assert_same_rows(
        scored_df.select(SCORED_ARTICLES.names),
        expected_rows(awkward_dir, "headline_scoring_job"),
    )


def test_batch_function_model_scores_with_custom_function(spark):
    model = BatchFunctionModel(
        lambda: lambda batch: np.array([[0.0, len(title), 2.0] for title in batch])
    )
    scored_df = score_headlines(
        create_titles_df(spark, "long", "long", "", None), model
    ).select("title", "sentiment_label")
    assert_same_rows(
        scored_df,
        [("long", "negative"), ("long", "negative"), ("", "neutral"), (None, None)],
    )


def test_long_text_is_scored_without_truncation():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "up": 1, "down": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)

    def compute_token_frequencies(_, inputs):
        mask = inputs["attention_mask"][..., None]
        assert mask.shape[1] <= 4
        return [(np.eye(3)[inputs["input_ids"]] * mask).sum(axis=1) / mask.sum(axis=1)]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    session = SimpleNamespace(
        get_inputs=lambda: input_specs, run=compute_token_frequencies
    )
    logits = transformer.predict_logits(
        ["up " * 900 + "down " * 99 + "other", "down"], tokenizer, session
    )
    np.testing.assert_allclose(logits, [[0.001, 0.9, 0.099], [0, 0, 1]])


def test_class_positions_follow_model_label_order():
    assert transformer.class_positions(
        {"0": "Neutral", "1": "Positive", "2": "Negative"}
    ) == [1, 2, 0]
    with pytest.raises(ValueError, match="classes"):
        transformer.class_positions({"0": "good", "1": "bad"})


def test_classifier_holdout_accuracy_and_save_load_round_trip(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    labels_df, articles_df = (
        load(spark, str(data_dir), name)
        for name in ("headline_labels", "news_articles")
    )
    classified_df = modelling.classify_headlines(labels_df, articles_df, str(tmp_path))
    assert_same_rows(
        classified_df.select(classified_df.columns[:4]),
        run_sql(data_dir, SPLIT_HEADLINES_SQL),
    )
    classified_pdf = classified_df.toPandas()
    holdout_pdf = classified_pdf[classified_pdf.split_name == "holdout"]
    assert (
        len(holdout_pdf) >= 200
        and np.mean(holdout_pdf.sentiment_label == holdout_pdf.human_label) >= 0.8
    )
    np.testing.assert_allclose(classified_pdf[list(CLASSES)].sum(axis=1), 1)
    report_df = spark.read.csv(str(tmp_path / "reports/holdout_accuracy"), header=True)
    assert float(report_df.first().holdout_accuracy) >= 0.8

    loaded_model = score_news.load_text_model(spark, str(tmp_path / "headline_model"))
    ascii_df = classified_df.where(F.col("title").rlike(r"\A\p{ASCII}*\z"))
    uppercase_df = score_headlines(
        ascii_df.select("article_id", F.upper("title").alias("title")), loaded_model
    )
    assert_same_rows(
        uppercase_df.select("article_id", *CLASSES),
        ascii_df.select("article_id", *CLASSES),
    )


def test_class_missing_from_training_data_is_never_predicted(spark):
    # Synthetic headlines.
    train_df = create_landed_df(
        spark,
        "headline_labels",
        [(1, "loss widens", "negative"), (2, "meeting held", "neutral")],
    )
    rows = score_headlines(
        create_titles_df(spark, "LOSS", "", "unheard of"),
        HeadlineClassifier.fit(train_df),
    ).collect()
    assert rows[0].sentiment_label == "negative"
    assert all(
        row.positive == 0 and row.negative + row.neutral == pytest.approx(1)
        for row in rows
    )


def test_score_headlines_rejects_streaming_dataframe(spark, awkward_dir):
    model = WordWeightModel(load(spark, str(awkward_dir), "word_weights"))
    with pytest.raises(ValueError, match="batch by batch"):
        score_headlines(load_stream(spark, str(awkward_dir), "news_articles"), model)


def build_identity_onnx_model() -> bytes:
    """Build a serialized ONNX model that casts token IDs to logits. Each protobuf field must be under 128 bytes."""

    def field(field_number, *values):
        if isinstance(values[0], int):
            return bytes([field_number << 3, *values])
        return bytes([field_number << 3 | 2, sum(map(len, values))]) + b"".join(values)

    def value_info(name, element_type):
        return field(1, name), field(2, field(1, field(1, element_type)))

    node = field(
        1,
        field(1, b"input_ids"),
        field(1, b"x"),
        field(2, b"logits"),
        field(4, b"CastLike"),
    )
    initializer = field(5, field(2, 1), field(8, b"x"), field(9, bytes(4)))
    graph = field(
        7,
        node,
        field(2, b"g"),
        initializer,
        field(11, *value_info(b"input_ids", 7)),
        field(12, *value_info(b"logits", 1)),
    )
    return field(1, 8) + graph + field(8, field(2, 15))


def test_onnx_model_directory_loads_and_runs_on_executors(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"low": 0, "high": 5}, unk_token="low"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_identity_onnx_model())
    with pytest.raises(FileNotFoundError, match="config.json"):
        score_news.load_text_model(spark, str(tmp_path))
    (tmp_path / "config.json").write_text(
        '{"id2label": {"0": "neutral", "1": "positive", "2": "negative"}}'
    )
    expected = [
        ("high low low", "neutral"),
        ("low high low", "positive"),
        ("low low high", "negative"),
        (None, None),
    ]
    scored_df = score_headlines(
        create_titles_df(spark, *dict(expected)),
        score_news.load_text_model(spark, str(tmp_path)),
    )
    assert_same_rows(scored_df.select("title", "sentiment_label"), expected)
