"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors and sums the counts by language
and hash bucket. The model is a matrix of log probabilities whose size does not depend on the corpus.
For inference it is broadcast and multiplied by each batch's sparse matrix of n-gram counts.

Normalizing over the trained languages alone would give confident predictions even for unseen scripts.
To avoid that, the model includes an unknown-language class with a uniform n-gram distribution.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged
from tickertone.llm.texts import readable_text

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

# Positions without an n-gram map to bucket 0. During training, that slot stores the document count.
_NO_FEATURE = 0
_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables by code point. Anything but a letter or mark maps to a boundary."""
    lowercase = np.full(sys.maxunicode + 1, _BOUNDARY, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(character)[0] in "LM":
            lowercase[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return lowercase, is_letter


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and start offsets."""
    strings = texts.to_pylist()
    joined = f" {'  '.join(strings)} ".encode("utf-32-le")
    return (
        np.frombuffer(joined, "<u4").astype(np.intp),
        ragged.lengths_to_offsets([len(text) + 2 for text in strings])[:-1],
    )


@dataclass(frozen=True)
class NgramHashing:
    """Feature hasher that maps each word's lowercase n-grams, including its boundaries, to ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 17

    def buckets(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the bucket of the n-gram starting at each character."""
        size = len(code_points)
        characters = np.pad(
            _build_character_tables()[0][code_points],
            (0, self.max_order),
            constant_values=_BOUNDARY,
        )
        in_word = characters != _BOUNDARY
        hashes = np.ones(size, np.uint32)
        interior_in_word = np.ones(size, bool)
        for offset in range(self.max_order):
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[offset : offset + size]
            ) * _MULTIPLIER
            if offset < 2:
                is_feature = in_word[:size] | in_word[offset : offset + size]
            else:
                is_feature = interior_in_word = (
                    interior_in_word & in_word[offset - 1 : offset - 1 + size]
                )
            yield ((hashes >> (32 - self.bits)) * is_feature).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of per-bucket log probabilities for each language.

    ``unknown_odds`` are the prior odds that a text is in none of the languages.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: NgramHashing
    unknown_odds: float

    def predict(self, texts: pa.Array) -> batches.Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, starts = _to_code_points(texts)
        log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        ngram_counts = np.zeros(len(texts), np.int64)
        for buckets in self.features.buckets(code_points):
            ngram_counts += np.add.reduceat(
                buckets != _NO_FEATURE, starts, dtype=np.int64
            )
            for language_scores, weights in zip(
                log_scores, self.log_probabilities, strict=True
            ):
                language_scores += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )
        unknown_log_scores = np.log(self.unknown_odds) - ngram_counts * np.log(
            self.log_probabilities.shape[1] - 1
        )
        all_log_scores = np.vstack([log_scores, unknown_log_scores])
        likelihoods = np.exp(all_log_scores - all_log_scores.max(axis=0))
        posterior = likelihoods[:-1].max(axis=0) / likelihoods.sum(axis=0)
        has_letter = np.logical_or.reduceat(
            _build_character_tables()[1][code_points], starts
        )
        predicted_indices = np.where(
            has_letter, log_scores.argmax(axis=0), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_indices),
            posterior * has_letter,
        )


def _count_buckets(labelled_docs: DataFrame, features: NgramHashing) -> DataFrame:
    """Count occurrences by ``language`` and ``bucket``, pre-aggregating within each partition before the shuffle."""
    num_buckets = 1 << features.bits

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        counts = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in partition:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts[language][_NO_FEATURE] += len(texts)
                for row_slice in batches.iter_slices(texts):
                    for buckets in features.buckets(
                        _to_code_points(texts[row_slice])[0]
                    ):
                        counts[language][1:] += np.bincount(
                            buckets, minlength=num_buckets
                        )[1:]
        for language, totals in counts.items():
            nonzero_buckets = np.flatnonzero(totals)
            yield np.full(len(nonzero_buckets), language), nonzero_buckets, totals[
                nonzero_buckets
            ]

    partial_counts = batches.map_partitions(
        labelled_docs, count_partition, "language int, bucket int, occurrences long"
    )
    return partial_counts.groupBy("language", "bucket").agg(
        F.sum("occurrences").alias("occurrences")
    )


def train_language_id(
    docs: DataFrame,
    features: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
    unknown_odds: float = 0.01,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Duplicate rows count separately.

    With no labelled rows, the model has no languages. Raises ``ValueError`` if there are so many labels that
    the matrix would exceed ``MAX_MODEL_BYTES``; the default features allow 256.
    """
    if smoothing <= 0 or unknown_odds <= 0:
        raise ValueError(
            f"smoothing and unknown_odds must be positive, got {smoothing} and {unknown_odds}"
        )
    labelled_docs = docs.select(
        F.col("lang").cast("string"), readable_text().alias("text")
    ).filter("lang IS NOT NULL")
    num_buckets = 1 << features.bits
    max_languages = MAX_MODEL_BYTES // (4 * num_buckets)
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {features.bits} hash bits"
        )
    counts = np.zeros((len(languages), num_buckets), np.float32)
    if languages:
        language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias(
            "language"
        )
        language, bucket, occurrences = (
            _count_buckets(labelled_docs.select(language_index, "text"), features)
            .toArrow()
            .columns
        )
        counts[language.to_numpy(), bucket.to_numpy()] = occurrences.to_numpy()
    doc_counts = counts[:, _NO_FEATURE].astype(np.float64)
    counts += smoothing
    counts /= counts[:, 1:].sum(axis=1, keepdims=True, dtype=np.float64)
    counts[:, _NO_FEATURE] = 1.0
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        tuple(languages), log_priors, np.log(counts, out=counts), features, unknown_odds
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on each row's full text.

    A text that is null or has no letters gets ``und`` and a score of 0, as does every text if the model has
    no languages. An out-of-distribution text gets the closest language, with a score near 0. Ties go to the
    language that sorts first. Duplicate rows are scored independently, and empty input produces no rows.
    No shuffle is required, and time and memory are linear in the text length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return batches.with_computed_columns(
        docs,
        readable_text(),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
