import math
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpora
from tickertone.llm import language_id, queries

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "an"],
    "sz": ["szę", "ri", "wó", "an", "prz"],
    "ру": ["ру", "ск", "ий", "на"],
}


def labelled_texts(rng, count, words=12):
    for language in rng.choices(list(SYLLABLES), k=count):
        yield " ".join(
            "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
        ), language


def train(spark, rows, **options):
    return language_id.train_language_id(
        spark.createDataFrame(rows, "text string, lang string"), **options
    )


def ngrams(text):
    for word in text.lower().split():
        word = f" {word} "
        yield from (
            word[i : i + n]
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
            if word[i : i + n] != " "
        )


def test_classifies_held_out_texts_and_edge_cases(spark):
    rng = random.Random(1)
    model = train(spark, [*labelled_texts(rng, 90), (None, "ka"), ("karito", None)])
    cases = [
        *labelled_texts(rng, 50),
        *labelled_texts(rng, 1, words=80_000),
        ("РУСКИЙ", "ру"),
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 = 🙂 \u0301", "und")]
    documents = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, [*documents, documents[0], (None, cases[0][0])]
        )
    )
    rows = language_id.identify_language(
        docs.withColumn("score", F.lit("old")), model
    ).collect()
    assert len(rows) == len(cases) + 2 and corpora.conflicting_columns_preserved(rows)
    for row in rows:
        assert row.lang_pred == cases[row.doc_id or 0][1]
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_score_matches_naive_bayes_posterior(spark):
    train_rows = [("ri an Rian", "a"), ("an an ka", "a"), ("ri ri wó", "b")]
    features = language_id.NgramHashing(bits=20)
    joint_probs = {}
    for language, prior in (("a", 2 / 3), ("b", 1 / 3)):
        counts = Counter(
            ngram
            for text, label in train_rows
            if label == language
            for ngram in ngrams(text)
        )
        total = counts.total() + 0.1 * (2**20 - 1)
        joint_probs[language] = prior * math.prod(
            (counts[ngram] + 0.1) / total for ngram in ngrams("ri")
        )
    model = train(spark, train_rows, features=features)
    row = language_id.identify_language(
        corpora.create_documents_df(spark, [(1, "RI!")]), model
    ).first()
    assert row.lang_pred == max(joint_probs, key=joint_probs.get)
    unknown_prob = 0.01 * math.prod(1 / (2**20 - 1) for _ in ngrams("ri"))
    assert row.score == pytest.approx(
        max(joint_probs.values()) / (sum(joint_probs.values()) + unknown_prob), rel=1e-4
    )


@cache
def bucket(ngram):
    hash_value = 1
    for character in ngram:
        hash_value = (
            (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        )
    return hash_value >> 15


def test_query_matches_reference_naive_bayes_on_full_table(spark, data_root, tmp_path):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    # Full texts are classified with near certainty, so add short prefixes to cover intermediate scores.
    rows += [
        row
        | {"doc_id": -1 - row["doc_id"], "text": row["text"][: 1 + row["doc_id"] % 4]}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    cleaned_texts = {
        row["doc_id"]: regex.sub(r"[^\p{L}\p{M}]", " ", row["text"]) for row in rows
    }
    features = {
        doc_id: Counter(filter(None, map(bucket, ngrams(text))))
        for doc_id, text in cleaned_texts.items()
    }
    train_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    ]
    doc_counts = Counter(row["lang"] for row in train_rows)
    feature_counts = {language: Counter() for language in sorted(doc_counts)}
    for row in train_rows:
        feature_counts[row["lang"]].update(features[row["doc_id"]])
    totals = {
        language: counts.total() + 0.1 * (2**17 - 1)
        for language, counts in feature_counts.items()
    }
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(rows)
        and sum(0.1 < row.score < 0.9 for row in predictions) > 10
    )
    for row in predictions:
        doc_features = features[row.doc_id]
        log_probs = {
            language: math.log(doc_counts[language] / len(train_rows))
            + sum(
                n * math.log((counts[feature] + 0.1) / totals[language])
                for feature, n in doc_features.items()
            )
            for language, counts in feature_counts.items()
        }
        best, unknown_log_prob = max(log_probs, key=log_probs.get), math.log(
            0.01
        ) - doc_features.total() * math.log(2**17 - 1)
        posterior = 1 / sum(
            math.exp(value - log_probs[best])
            for value in (*log_probs.values(), unknown_log_prob)
        )
        assert (row.lang_pred, row.score) == (
            (best, pytest.approx(posterior, abs=1e-4)) if doc_features else ("und", 0)
        )


def test_unseen_script_predicts_known_language_with_zero_confidence(spark):
    rng = random.Random(2)
    model = train(spark, list(labelled_texts(rng, 300)))
    known_text, _ = next(labelled_texts(rng, 1))
    texts = ["Ο καιρός είναι καλός σήμερα", "今天的天气很好", f"{known_text} καιρός"]
    rows = (
        language_id.identify_language(
            corpora.create_documents_df(spark, list(enumerate(texts))), model
        )
        .sort("doc_id")
        .collect()
    )
    assert all(row.lang_pred in SYLLABLES for row in rows)
    assert [row.score for row in rows] == pytest.approx([0, 0, 1], abs=1e-6)


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    docs = corpora.create_documents_df(spark, [(1, "same")])
    prediction = language_id.identify_language(
        docs, train(spark, [("same", "b"), ("same", "a")])
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    assert (
        language_id.identify_language(docs, train(spark, [("same", None)]))
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="hash bits"):
        train(spark, [("text", f"language {index}") for index in range(300)])
