"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns. Each row is treated as one document, even if
its id is null or duplicated. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import jaccard, language_id, packing, pii, suffix_dedup
from tickertone.llm.queries import read_documents
from tickertone.llm.staging import keep, scratch_space
from tickertone.llm.texts import WHITE_SPACE
from tickertone.session import build_session
from tickertone.sources.files import join_path
from tickertone.sources.tables import store_parquet

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = jaccard.Similarity(shingle_words=5, threshold=0.8)
MIN_REPEAT_BYTES = suffix_dedup.FIFTY_WORDS_BYTES


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the labelled documents. Null and empty texts are dropped, and duplicate rows are scored
    independently. If there are no labels to train on, every text that contains a letter is kept.
    """
    model = language_id.train_language_id(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_language(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    ``NEAR_DUPLICATES`` defines the similarity threshold, which is inclusive. Null ids sort last, duplicate rows
    are reduced to one, and all texts that are null or contain no words are kept.
    """
    return jaccard.drop_near_duplicates(docs, NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated substrings that are at least ``MIN_REPEAT_BYTES`` long.

    Documents left with no words are dropped, including null texts and all duplicate rows that reach that length.
    """
    deduplicated_df = suffix_dedup.remove_repeated_bytes(docs, MIN_REPEAT_BYTES)
    return _refresh_n_chars(
        deduplicated_df.filter(F.col("text").rlike(f"[^{WHITE_SPACE}]"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card numbers and phone numbers with placeholders.

    All rows are kept, including null texts and duplicates. Overlapping matches share one placeholder.
    """
    return _refresh_n_chars(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with BPE and pack the tokens. Returns one row per padded training sequence.

    Each document ends with an end-of-text token; a null or empty text yields only that token.
    Duplicate rows are packed individually.
    """
    return packing.pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next.

    If ``output_dir`` is set, each table is saved there under its stage name. Otherwise only the sequences are kept.
    """
    docs = read_documents(spark, sf_dir)
    with scratch_space(spark, "pipeline") as scratch:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            stage_df, materialize = stage(spark, docs, sf_dir), (
                keep if stage_number == len(STAGES) else scratch.table
            )
            docs = (
                store_parquet(stage_df, join_path(output_dir, name))
                if output_dir
                else materialize(stage_df, name)
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data, args.output)


if __name__ == "__main__":
    main()
