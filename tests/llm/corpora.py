"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Documents = list[tuple[int | None, str | None]]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "text_id",
    "count",
    "size",
    "spans",
    "copies",
    "first_id",
    "rank",
    "host",
    "odd.name",
)


def create_documents_df(spark: SparkSession, documents: Documents) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, coalesced to two partitions."""
    ids, texts = zip(*documents, strict=True) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"é{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def edge_case_documents(rng: random.Random) -> Documents:
    """Return documents covering null and blank texts, unusual whitespace, duplicate rows, and null or reused ids."""
    duplicate_text = random_text(rng, 120)
    null_id_text = random_text(rng, 120)
    return [
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, " \t\r\n\x0b\x0c "),
        (-5, "One"),
        (-6, "one\n"),
        (-7, "É no\xa0break \x00 日本語 🙂"),
        (-8, "é no\xa0break \x00 日本語 🙂"),
        (-9, duplicate_text),
        (-9, duplicate_text),
        (-10, random_text(rng, 90)),
        (-10, random_text(rng, 90)),
        (None, null_id_text),
        (-11, f"{null_id_text} tail"),
        (None, random_text(rng, 70)),
        (None, None),
    ]


def corpus_with_duplicates(seed: int, originals: int = 40) -> Documents:
    """Generate a shuffled corpus with exact duplicates, near-duplicate chains and shared passages, plus edge cases."""
    rng = random.Random(seed)
    passages = [random_text(rng, length) for length in (30, 49, 50, 51, 90)]
    texts = []
    for _ in range(originals):
        text = random_text(rng, rng.choice([2, 4, 9, 30, 60, 150, 400]))
        if rng.random() < 0.5:
            text = (
                f"{text}\n{rng.choice(passages)} {random_text(rng, rng.randrange(20))}"
            )
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            texts.append(
                apply_random_edits(
                    rng, rng.choice([text, texts[-1]]) + " .", rng.randrange(8)
                )
            )
        texts += [text] * rng.choice([0, 0, 0, 2])
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents(rng)]
