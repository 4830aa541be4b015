"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

Nearly all word windows are unique, and grouping them all would shuffle many times the corpus size.
Instead, each partition first sketches its windows, and the sketches are summed (Cormode and Muthukrishnan,
2005). The merged sketch never underestimates how many texts contain a window, so a second pass can
group only the windows estimated to repeat without missing any duplicates.

A window's sketch key is its minimizer: the smallest fingerprint among its n-grams of half the window length.
Identical windows share a key, as do most adjacent windows, which then need only one sketch update.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, hashing, ragged, routing, sharded_tables
from tickertone.llm.sharded_tables import ShardedTable
from tickertone.llm.staging import MAX_BROADCAST_BYTES, keep, scratch_space
from tickertone.llm.texts import (
    SPANS_TYPE,
    WHITE_SPACE,
    deduplicate_texts,
    gaps_between,
    let,
    merge_spans,
    text_or_empty,
    unique_name,
    join_by_digest,
    words,
)

# The sketch has one _DEPTH x _WIDTH shard per _TEXT_BYTES_PER_SHARD of text, which fills a third of its counters.
_DEPTH = 4
_WIDTH = 1 << 19
_COUNTERS = _DEPTH * _WIDTH
_TEXT_BYTES_PER_SHARD = 16 << 20


class _Windows:
    """Sliding windows over a text block. ``keys`` has one hash per run of adjacent windows that share a minimizer."""

    def __init__(self, length: int, block: pa.RecordBatch) -> None:
        self._length, self._block = length, block
        self._words, self._offsets = hashing.word_fingerprints(block["text"])
        ngram_size = (length + 1) // 2
        minimizers = hashing.sliding_reduce(
            hashing.sliding_reduce(self._words, ngram_size),
            length - ngram_size + 1,
            np.minimum,
        )
        self._rows, self._starts = ragged.expand(
            np.maximum(np.diff(self._offsets) - length + 1, 0)
        )
        minimizers = minimizers[self._offsets[self._rows] + self._starts]
        self._runs = ragged.run_offsets(minimizers, self._rows)
        self.keys = [hashing.mix(minimizers[self._runs[:-1]])]

    def finish(self, values: Sequence[np.ndarray]) -> batches.Columns:
        """Return the windows in runs that the sketch flags as repeated, with their 128-bit fingerprints."""
        is_candidate = np.repeat(values[0] > 0, np.diff(self._runs))
        rows = self._rows[is_candidate]
        starts = self._starts[is_candidate]
        positions = self._offsets[rows] + starts
        hash_halves = [
            hashing.sliding_reduce(hashes, self._length)[positions]
            for hashes in (self._words, hashing.mix(self._words))
        ]
        return (
            *hash_halves,
            self._block["text_id"].take(rows),
            self._block["first_id"].take(rows),
            starts,
        )


def _cells(keys: np.ndarray) -> np.ndarray:
    """Return each key's counter index for every row of a sketch shard."""
    return np.stack(
        [hashing.combine(keys, row) % _WIDTH + row * _WIDTH for row in range(_DEPTH)]
    )


def _counter_indices(length: int, shards: int, block: pa.RecordBatch) -> np.ndarray:
    """Return the counters to increment for a block's windows, each packed as a shard ID and cell index."""
    keys = np.concatenate(
        [_Windows(length, chunk).keys[0] for chunk in batches.blocks([block])]
    )
    return routing.shard_of(keys, shards) << 32 | _cells(keys)


def _build_sketch_shard(counted: routing.Records) -> batches.Arrays:
    """Pack a shard into one bit per counter, since lookups only test whether a count exceeds 1."""
    counter_indices, counts = counted
    is_repeated = np.zeros(_COUNTERS, bool)
    is_repeated[counter_indices.astype(np.uint32)] = counts > 1
    return {"bits": np.packbits(is_repeated, bitorder="little")}


def _probe_repeated(shard: batches.Arrays, keys: np.ndarray) -> np.ndarray:
    cells = _cells(keys)
    return (shard["bits"][cells >> 3] >> (cells & 7) & 1).min(axis=0)


def _build_count_min_sketch(texts: DataFrame, length: int) -> ShardedTable:
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 1
    shards = math.ceil(total_bytes / _TEXT_BYTES_PER_SHARD)
    payloads = sharded_tables.count_into_shards(
        texts.select("text"),
        shards,
        partial(_counter_indices, length, shards),
        _build_sketch_shard,
        routing.upper_half,
    )
    return ShardedTable(payloads, shards, _probe_repeated)


def _is_later_document(doc_id: Column, earliest_id: Column) -> Column:
    return earliest_id.isNotNull() & ~doc_id.eqNullSafe(earliest_id)


def find_copied_passages(
    docs: DataFrame,
    window_words: int = 50,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``copied_spans``: word index ranges covered by windows that also occur under a smaller ``doc_id``.

    Texts are tokenized on ASCII whitespace and compared without normalization. A passage is not flagged in the
    first document that contains it, even if repeated there, or in rows with the same ID. Windows are matched against
    the original input. Null texts and texts shorter than a window get no spans, and empty input yields empty output.
    Each text is processed in a single task, with time and memory proportional to its length.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, got {window_words}")
    fingerprint_cols = ["high", "low"]
    first_id = F.col("first_id")
    start = F.col("start")
    with scratch_space(docs.sparkSession, "passages") as scratch:
        texts = deduplicate_texts(docs, scratch)
        id_type = texts.schema["first_id"].dataType.simpleString()
        candidates = sharded_tables.look_up(
            [_build_count_min_sketch(texts, window_words)],
            texts.select("text_id", "first_id", "text"),
            partial(_Windows, window_words),
            f"high long, low long, text_id long, first_id {id_type}, start int",
            partial(scratch.table, name="windows"),
            max_broadcast_bytes,
        )
        window_counts = candidates.groupBy(fingerprint_cols).agg(
            F.min(first_id).alias("earliest"), F.count("*").alias("holders")
        )
        duplicate_windows = scratch.table(
            window_counts.filter("holders > 1").drop("holders"), "repeated"
        )
        spans = (
            candidates.join(duplicate_windows.hint("merge"), fingerprint_cols)
            .filter(_is_later_document(first_id, F.col("earliest")))
            .groupBy("text_id")
            .agg(
                merge_spans(
                    F.collect_list(F.struct(start, (start + window_words).alias("end")))
                ).alias("spans")
            )
        )
        affected_texts = texts.join(spans, "text_id", "left").filter(
            "copies > 1 OR spans IS NOT NULL"
        )
        matches = keep(
            affected_texts.select("digest", "first_id", "spans"), "copied-passages"
        )

    match_col = unique_name("passages")
    full_span = F.array(F.struct(F.lit(0), F.size(words(text_or_empty())))).cast(
        SPANS_TYPE
    )
    spans = F.when(
        _is_later_document(F.col("doc_id"), F.col(match_col).first_id),
        F.filter(full_span, lambda span: span.end >= window_words),
    ).otherwise(F.coalesce(F.col(match_col).spans, F.array()))
    return (
        join_by_digest(docs, matches, match_col)
        .withColumn("copied_spans", spans)
        .drop(match_col)
    )


def remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the words in sorted, disjoint ``spans`` from ``text``. Remaining words keep their trailing whitespace."""

    def join_remaining_tokens(tokens: Column) -> Column:
        gaps = gaps_between(spans, F.size(tokens))
        slices = F.transform(
            gaps, lambda gap: F.slice(tokens, gap.start + 1, gap.end - gap.start)
        )
        return F.array_join(F.flatten(slices), "")

    tokens = F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)
    return F.when(F.size(spans) > 0, let(tokens, join_remaining_tokens)).otherwise(text)
