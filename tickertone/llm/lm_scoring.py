"""Text scoring with an n-gram language model stored in log-frequency Bloom filters.

The filters store the quantised count of every n-gram, including singletons. For every context they also store
its *mass*, the sum of the quantised counts of the n-grams that extend it, and its number of distinct *successors*.
Unigrams, the lowest order, are counted exactly. The orders are combined by Witten-Bell interpolation::

    p(token | context) = (count + escape * p(token | shorter context)) / (mass + escape)

where ``escape`` is proportional to the number of successors. A filter false positive looks like an extra successor
with a count of 1, and a large vocabulary produces many per context. Their expected number is therefore added to
the context's mass and successors, so that the probabilities computed from the actual filter lookups sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, hashing, ragged, routing, sharded_tables
from tickertone.llm.frequency_filter import (
    FALSE_POSITIVE_RATE,
    LogScale,
    build_filter,
    read_codes,
)
from tickertone.llm.routing import Route
from tickertone.llm.sharded_tables import ShardedTable
from tickertone.llm.staging import MAX_BROADCAST_BYTES, keep, scratch_space
from tickertone.llm.texts import text_or_empty

_TEXT_BYTES_PER_SHARD = 8 << 20
# Quantising an n-gram's count preserves the sum of the probabilities; quantising its context's statistics does not.
_COUNT_SCALE = LogScale(1.5)
_CONTEXT_SCALE = LogScale(1.05)
# Bit layout of a lookup result, low to high: mass code, mass code minus successor code, count.
_CODE_BITS = 10

# The boundary token ends each text and is the context of its first word.
_BOUNDARY = hashing.GOLDEN_GAMMA


@dataclass(frozen=True)
class Smoothing:
    """Interpolation settings for n-gram orders up to ``order``.

    ``pseudo_count`` is added to each unigram count. A context reserves ``escape_weight`` counts per distinct
    successor for the next lower order. Standard Witten-Bell smoothing uses 1, which overweights singletons.
    """

    order: int = 3
    pseudo_count: float = 0.1
    escape_weight: float = 4.0

    def __post_init__(self) -> None:
        if min(self.order, self.pseudo_count, self.escape_weight) <= 0:
            raise ValueError(f"All settings must be positive, got {self}")


@dataclass(frozen=True)
class NgramModel:
    """One lookup table per n-gram order, with the training corpus's ``tokens`` and ``distinct_tokens`` counts."""

    tables: Sequence[ShardedTable]
    tokens: int
    distinct_tokens: int
    smoothing: Smoothing


def _filter_keys(fingerprints: np.ndarray, shards: int) -> np.ndarray:
    """Truncate fingerprints to the shard bits plus 32 bits, still far more than a filter can distinguish."""
    return fingerprints & ~np.uint64((1 << max(0, 32 - shards.bit_length())) - 1)


class _Ngrams:
    """The ``keys`` of the n-grams ending at each token in a block of texts, with ``exist`` as their validity mask."""

    def __init__(self, order: int, shards: int, block: pa.RecordBatch) -> None:
        words, offsets = hashing.word_fingerprints(block["text"], lower_ascii=True)
        tokens = np.insert(words, offsets[1:], _BOUNDARY)
        self.offsets = offsets + np.arange(len(offsets))
        ngrams = accumulate(
            [tokens] * order,
            lambda prefix, token: np.roll(prefix, 1) * hashing.GOLDEN_GAMMA + token,
        )
        self.keys = [next(ngrams), *(_filter_keys(ngram, shards) for ngram in ngrams)]
        self.exist = np.ones((order, len(tokens)), bool)
        for position in range(order - 2):
            self.exist[
                position + 2 :,
                np.minimum(self.offsets[:-1] + position, self.offsets[1:] - 1),
            ] = False


def _build_unigram_shard(records: routing.Records) -> batches.Arrays:
    tokens, counts = records
    return {
        "tokens": tokens,
        "occurrences": counts.astype(np.min_scalar_type(counts.max())),
    }


def _compute_token_totals(
    partition: Iterator[pa.RecordBatch],
) -> Iterator[batches.Columns]:
    for batch in partition:
        counts = [
            batches.load_arrays(payload.as_py())["occurrences"]
            for payload in batch["body"]
        ]
        yield [int(shard_counts.sum()) for shard_counts in counts], list(
            map(len, counts)
        )


def _build_context_shard(records: routing.Records) -> batches.Arrays:
    """Build the mass and successor filters. The first code is implicit, so singleton contexts use no bits."""
    contexts, mass, successors = records
    return {
        "mass": build_filter(contexts, _CONTEXT_SCALE.codes(mass) - 1),
        "successors": build_filter(contexts, _CONTEXT_SCALE.codes(successors) - 1),
    }


def _build_ngram_filters(
    texts: DataFrame, order: int, shards: int
) -> tuple[DataFrame, DataFrame]:
    """Materialise and return the count filters and context filters for one n-gram order."""
    ngram_route = Route(shards, 3, [np.add, np.maximum])
    context_route = Route(shards, 3, [np.add, np.add])

    def emit_ngrams(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for block in batches.blocks(partition, sharded_tables.BLOCK_BYTES):
            ngrams = _Ngrams(order, shards, block)
            keys = ngrams.keys[-1][ngrams.exist[-1]]
            contexts = np.roll(ngrams.keys[-2], 1)[ngrams.exist[-1]]
            yield ngram_route.messages(
                [keys, np.ones_like(keys), _filter_keys(contexts, shards)]
            )

    def aggregate_shard(
        shard: int, messages: Iterator[pa.RecordBatch]
    ) -> Iterator[batches.Columns]:
        keys, counts, contexts = ngram_route.reduced(messages)
        codes = _COUNT_SCALE.codes(counts)
        yield routing.make_payload_row(
            shard, batches.dump_arrays({"counts": build_filter(keys, codes)})
        )
        yield context_route.messages(
            [contexts, _COUNT_SCALE.levels[codes], np.ones_like(keys)]
        )

    with scratch_space(texts.sparkSession, "ngrams") as scratch:
        ngram_messages = ngram_route.relayed(
            batches.map_partitions(texts, emit_ngrams, routing.MESSAGE_SCHEMA)
        )
        aggregated = scratch.table(
            routing.shuffle_to_targets(ngram_messages, shards, aggregate_shard),
            "counts",
            large_rows=True,
        )
        contexts = sharded_tables.build_shards(
            aggregated.filter("planes IS NOT NULL"), context_route, _build_context_shard
        )
        counts = aggregated.filter("planes IS NULL").withColumn("is_count", F.lit(True))
        filters = keep(
            counts.union(contexts.withColumn("is_count", F.lit(False))),
            "filters",
            large_rows=True,
        )
    return filters.filter("is_count").drop("is_count"), filters.filter(
        "NOT is_count"
    ).drop("is_count")


def _probe(shards: int, part: batches.Arrays, keys: np.ndarray) -> np.ndarray:
    """Look up n-gram keys in one part of a shard, setting only that part's bit fields in the packed results."""
    if "counts" in part:
        return read_codes(part["counts"], keys) << 2 * _CODE_BITS
    if "tokens" in part:
        counts, (found, indices) = np.zeros(len(keys), np.int64), ragged.find_sorted(
            part["tokens"], keys
        )
        counts[found] = part["occurrences"][indices]
        return counts << 2 * _CODE_BITS
    contexts = _filter_keys(keys, shards)
    results = read_codes(part["mass"], contexts)
    repeated = np.flatnonzero(results)
    code_deltas = np.maximum(
        results[repeated] - read_codes(part["successors"], contexts[repeated]), 0
    )
    results[repeated] |= code_deltas << _CODE_BITS
    return results


def _decode_context_stats(packed_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    levels = _CONTEXT_SCALE.levels[1:]
    code_mask = (1 << _CODE_BITS) - 1
    mass_codes = packed_stats & code_mask
    return levels.take(mass_codes), levels.take(
        mass_codes - (packed_stats >> _CODE_BITS & code_mask)
    )


class _Scorer:
    """Scores one block of texts from its n-gram lookup results."""

    def __init__(
        self,
        smoothing: Smoothing,
        shards: int,
        tokens: int,
        vocabulary: int,
        per_token: bool,
        block: pa.RecordBatch,
    ) -> None:
        self._smoothing = smoothing
        self._tokens = tokens
        self._vocabulary = vocabulary
        self._per_token = per_token
        self._ids = block["doc_id"]
        self._ngrams = _Ngrams(smoothing.order, shards, block)
        self.keys = [
            keys[is_valid]
            for keys, is_valid in zip(
                self._ngrams.keys, self._ngrams.exist, strict=True
            )
        ]

    def _in_context(
        self, probability: np.ndarray, lookups: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Interpolate each token's probability given its longest context, starting from its unigram probability.

        An n-gram is counted only if both its prefix and suffix were seen, so false positives are limited to
        successors of the shorter context.
        """
        lower_order = lookups[0]
        n_candidates = self._vocabulary
        is_seen = lower_order >> 2 * _CODE_BITS > 0
        for is_valid, results in zip(self._ngrams.exist[1:], lookups[1:], strict=True):
            context = np.roll(lower_order, 1)
            has_context = np.roll(is_seen, 1) & is_valid
            higher_order = np.zeros_like(lower_order)
            higher_order[is_valid] = results
            mass, successors = _decode_context_stats(context)
            false_positives = FALSE_POSITIVE_RATE * np.maximum(
                n_candidates - successors, 0
            )
            mass = (mass + false_positives) * has_context
            successors = successors + false_positives
            count = (
                np.minimum(
                    _COUNT_SCALE.levels.take(higher_order >> 2 * _CODE_BITS), mass
                )
                * is_seen
            )
            escape = self._smoothing.escape_weight * successors
            probability = (count + escape * probability) / (mass + escape)
            lower_order = higher_order
            n_candidates = successors
            is_seen = count > 0
        return probability

    def finish(self, lookups: Sequence[np.ndarray]) -> batches.Columns:
        """Return each text's id, total and in-vocabulary token counts, and unigram and interpolated scores."""
        offsets = self._ngrams.offsets
        pseudo_count = self._smoothing.pseudo_count
        counts = lookups[0] >> 2 * _CODE_BITS
        unigram_probs = (counts + pseudo_count) / (
            self._tokens + pseudo_count * (self._vocabulary + 1)
        )
        token_scores = np.log10(self._in_context(unigram_probs, lookups))
        sums = [
            ragged.row_sums(values, offsets)
            for values in (np.minimum(counts, 1), np.log10(unigram_probs), token_scores)
        ]
        extra_columns = (
            [pa.LargeListArray.from_arrays(offsets, token_scores)]
            if self._per_token
            else []
        )
        return self._ids, np.diff(offsets), *sums, *extra_columns


def train_language_model(
    docs: DataFrame, smoothing: Smoothing = Smoothing()
) -> NgramModel:
    """Train an n-gram model on all texts. Tokens are words, with A-Z lowercased, plus one boundary token per text.

    A null or empty text contributes only its boundary token, duplicate rows are each counted, and empty input gives
    an empty model. N-grams are pre-aggregated per block before the shuffle, and the shard count scales with the
    corpus. Texts are never split, so a task needs about thirty bytes of memory per byte of its longest text.
    """
    texts = docs.select(text_or_empty().alias("text"))
    shards = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / _TEXT_BYTES_PER_SHARD
    )
    unigrams = sharded_tables.count_into_shards(
        texts, shards, lambda block: _Ngrams(1, 1, block).keys[0], _build_unigram_shard
    )
    totals = (
        batches.map_partitions(
            unigrams, _compute_token_totals, "tokens long, distinct_tokens long"
        )
        .groupBy()
        .sum()
        .first()
    )
    shard_dfs = [unigrams]
    for order in range(2, smoothing.order + 1):
        counts, contexts = _build_ngram_filters(texts, order, shards)
        shard_dfs[-1:] = shard_dfs[-1].union(contexts), counts
    tables = [ShardedTable(df, shards, partial(_probe, shards)) for df in shard_dfs]
    return NgramModel(tables, totals[0] or 0, totals[1] or 0, smoothing)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    per_token: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

    ``score`` is the log probability of the text under the full model, and ``base_score`` uses unigrams only.
    ``per_token`` adds the per-token terms of ``score`` as ``token_scores``. A null or empty text is scored on its
    boundary token, duplicate rows are each scored, and an empty model scores 0. A text from the training set is
    predicted by its own n-grams, so score held-out texts to avoid leakage.

    For any context, the probabilities of all known tokens plus one unknown token sum to 1, up to two sources of
    error. Quantising the mass contributes at most 3%. False positives add random noise with a standard deviation of
    at most ``0.5 / (1 + escape_weight)`` for a singleton context, and less for more frequent contexts.
    """
    texts = docs.select(F.col("doc_id").alias("doc_id"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    extra_fields = ", token_scores array<double>" if per_token else ""
    return sharded_tables.look_up(
        model.tables,
        texts,
        partial(
            _Scorer,
            model.smoothing,
            model.tables[0].shards,
            model.tokens,
            model.distinct_tokens,
            per_token,
        ),
        f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double{extra_fields}",
        partial(keep, purpose="scores"),
        max_broadcast_bytes,
    )
