"""Exact BM25 ranking of all documents for a set of queries, using integer scores.

A score is the inner product of the query's term weights and the document's term *impacts*. For each block of
queries, one pass over the texts computes the corpus statistics and every document's impact vector. Vectors are
restricted to the block's terms, which tightens the norm bounds. No text or vector is shuffled. The highest-norm
vectors are searched first, by :mod:`~tickertone.llm.impact_buckets`; their scores are the pruning thresholds
for the remaining vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, impact_buckets, lemp, ragged
from tickertone.llm.impact_buckets import QueryVectors
from tickertone.llm.staging import Scratch, broadcasting, keep, scratch_space
from tickertone.llm.texts import let, text_or_empty

# Approximate memory budget for a block's query texts plus the result rows that a task holds for them.
QUERY_BLOCK_BYTES = 8 << 20

_TEXT_BYTES_PER_SLICE = 2 << 20
_LONGEST_VECTOR_FRACTION = 1 / 16


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with the saturation ``k1`` in tenths and the length normalisation ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must lie in 0..100, got {self}"
            )

    @staticmethod
    def weight(documents: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency (IDF) weight, in thousandths."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def length_factor(
        self, length: Column, documents: int, total_length: int
    ) -> Column:
        """Return the length normalisation factor ``1 - b + b * length / mean_length``, in percent."""
        scaled = length.cast("decimal(38)") * (self.b_percent * documents)
        return (
            100 - self.b_percent + F.call_function("div", scaled, F.lit(total_length))
        )

    def impact(self, occurrences: Column, length_factor: Column) -> Column:
        """Return the saturated, length-normalised term frequency, in millionths."""
        count = occurrences.cast("long")
        return F.call_function(
            "div", count * 1_000_000_000, count * 1000 + length_factor * self.k1_tenths
        ).cast("int")


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts and return the flattened terms and the number of terms per text.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    data, offsets = ragged.flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    data = data + (data - ord("A") < 26).view(np.uint8) * 32
    in_term = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    edges = np.flatnonzero(in_term[1:] != in_term[:-1]) + 1
    terms = ragged.to_binary_array(
        data[in_term], ragged.lengths_to_offsets(edges[1::2] - edges[::2])
    )
    return terms, np.diff(np.searchsorted(edges[::2], offsets))


def _count_term_codes(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text term counts in CSR form: offsets, distinct codes and counts. Negative codes are ignored."""
    keys, counts = np.unique(
        (np.arange(len(lengths)).repeat(lengths) << 32 | codes)[codes >= 0],
        return_counts=True,
    )
    return (
        np.searchsorted(keys >> 32, np.arange(len(lengths) + 1)),
        keys & 0xFFFFFFFF,
        counts,
    )


def _count_terms(
    vocabulary: Broadcast, partition: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    for block in batches.blocks(partition, _TEXT_BYTES_PER_SLICE):
        terms, lengths = _terms(block["text"])
        offsets, *columns = _count_term_codes(
            pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy(), lengths
        )
        yield block["doc_id"], lengths, *(
            pa.LargeListArray.from_arrays(offsets, column) for column in columns
        )


def _build_impact_vectors(
    texts: DataFrame, vocabulary: pa.Array, bm25: Bm25, scratch: Scratch
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the documents' impact vectors over a vocabulary, the high-norm cutoff, and each term's IDF weight."""
    length = F.col("length")
    with broadcasting(texts.sparkSession, vocabulary) as vocabulary_bc:
        schema = "doc_id long, length long, terms array<int>, occurrences array<int>"
        counts = batches.map_partitions(
            texts, partial(_count_terms, vocabulary_bc), schema
        )
        counts, (n_docs, total_length) = scratch.measured_table(
            counts, "counts", F.count_if(length > 0), F.sum(length)
        )
    terms, doc_freqs = (
        counts.select(F.explode("terms")).groupBy("col").count().toArrow().columns
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[terms.to_numpy()] = [
        bm25.weight(n_docs, doc_freq) for doc_freq in doc_freqs.to_pylist()
    ]
    length_factor = bm25.length_factor(length, n_docs or 0, total_length or 1)
    squared_norm = F.aggregate(
        "impacts", F.lit(0.0), lambda acc, impact: acc + impact.cast("double") * impact
    )
    vectors = (
        counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
        .withColumn(
            "impacts",
            let(
                length_factor,
                lambda factor: F.transform(
                    "occurrences", lambda tf: bm25.impact(tf, factor)
                ),
            ),
        )
        .select("doc_id", F.sqrt(squared_norm).alias("norm"), "terms", "impacts")
        .sortWithinPartitions(F.desc("norm"))
    )
    vectors, (norm_cutoff,) = scratch.measured_table(
        vectors, "vectors", F.percentile_approx("norm", 1 - _LONGEST_VECTOR_FRACTION)
    )
    return vectors, norm_cutoff or 0.0, weights


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, bm25: Bm25, scratch: Scratch
) -> DataFrame:
    """Return the top ``k`` documents for each query in a block. ``number`` is the query's index in the block."""
    terms, lengths = _terms(block["text"].combine_chunks())
    encoded = terms.dictionary_encode()
    vectors, norm_cutoff, weights = _build_impact_vectors(
        texts, encoded.dictionary, bm25, scratch
    )
    offsets, codes, _ = _count_term_codes(encoded.indices.to_numpy(), lengths)
    queries = QueryVectors(offsets, codes, weights[codes])
    norm = F.col("norm")

    def search_top_k(
        doc_vectors: DataFrame, thresholds: np.ndarray, *previous_matches: DataFrame
    ) -> DataFrame:
        with broadcasting(texts.sparkSession, (queries, thresholds)) as queries_bc:
            matches = batches.map_partitions(
                doc_vectors,
                lambda partition: [
                    impact_buckets.search(*queries_bc.value, k, partition)
                ],
                "number long, doc_id long, score long",
            )
            candidates = reduce(DataFrame.union, previous_matches, matches)
            return scratch.table(
                lemp.select_top_k(candidates, ["number"], "doc_id", "score", k), "best"
            )

    thresholds = np.ones(len(block), np.int64)
    initial_top_k = search_top_k(vectors.filter(norm >= norm_cutoff), thresholds)
    query_indices, scores = (
        initial_top_k.filter(F.col("rank") == k)
        .select("number", "score")
        .toArrow()
        .columns
    )
    thresholds[query_indices.to_numpy()] = scores.to_numpy()
    # Vectors are stored sorted by norm, so the scan skips those that cannot reach any query's threshold.
    min_norm = np.min(
        thresholds / np.maximum(queries.norms, lemp.SCORE_TOLERANCE),
        initial=norm_cutoff,
    )
    return search_top_k(
        vectors.filter((norm >= float(min_norm)) & (norm < norm_cutoff)),
        thresholds,
        initial_top_k.drop("rank"),
    )


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents for each query (``item_id``, ``text``) as ``rank``, ``doc_id`` and ``score``.

    Texts are split on ASCII punctuation, space and control characters, with A-Z lowercased. Terms are deduplicated
    within each query. Only positive scores are returned, with ties broken by ascending id. A null or empty text
    never matches, and empty input returns no rows. Duplicate rows are treated as separate documents or queries.
    A document with a null id counts towards the corpus statistics but is not returned. A very long text is
    processed by a single task, with time and memory proportional to its length.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    spark = docs.sparkSession
    text = text_or_empty().alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    results = []
    with scratch_space(spark, "search") as scratch:
        query_bytes = F.octet_length("text") + 16 * k
        for block in lemp.iter_query_blocks(
            queries.select("item_id", text), query_bytes, QUERY_BLOCK_BYTES, scratch
        ):
            items = spark.createDataFrame(
                pa.table({"number": np.arange(len(block)), "item_id": block.column(0)})
            )
            with scratch_space(spark, "vectors") as block_scratch:
                top_k = _search_block(texts, block, k, bm25, block_scratch).join(
                    F.broadcast(items), "number"
                )
                results.append(
                    keep(top_k.select("item_id", "rank", "doc_id", "score"), "ranking")
                )
    return reduce(DataFrame.union, results)
