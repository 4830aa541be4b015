"""Exact substring deduplication at byte level, using a sparse suffix array.

One row per byte would shuffle hundreds of times the corpus size, so the array indexes only
:mod:`~tickertone.llm.anchors`. Each anchor represents the windows around it, and
:mod:`~tickertone.llm.prefix_doubling` ranks the core substring that those windows share. Two windows are equal if
their cores have the same rank and their left and right margins match, so a final comparison of the margins makes
the result byte-exact. A single array supports multiple window lengths.

Inside a repeat, an anchor's entire context is duplicated, which resolves all of its windows at once. Individual
windows are compared only at the edges of a repeat, where the same core occurs in different contexts (*variants*).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, hashing, ragged, routing, sharded_tables, staging
from tickertone.llm.anchors import Anchors, SamplingParams
from tickertone.llm.prefix_doubling import HOP_BITS, rank_cores
from tickertone.llm.staging import Scratch, keep, scratch_space
from tickertone.llm.texts import (
    SPANS_TYPE,
    deduplicate_texts,
    gaps_between,
    let,
    text_or_empty,
    unique_name,
    join_by_digest,
)

MIN_BYTES = 400
FIFTY_WORDS_BYTES = 300

_WINDOWS_PER_SHARD = 1 << 20
# An anchor's windows start between ``first`` and ``last`` and end by ``limit``. Its core is ``position..core_end``.
_EXTENT_COLUMNS = ("first", "last", "position", "core_end", "limit")
_EXTENT_SCHEMA = ", ".join(f"{name} int" for name in _EXTENT_COLUMNS)
# Sentinel rank for a periodic run, which is stored as an anchor whose windows are all known to repeat.
_PERIODIC = -1


def _fingerprint_margins(
    hasher: hashing.SubstringHasher,
    start: np.ndarray,
    position: np.ndarray,
    core_end: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Hash the margins ``start..position`` and ``core_end..end`` together with the core length."""
    left_hash = hashing.combine(
        hasher.fingerprints(start, position), core_end - position
    )
    return left_hash + hasher.fingerprints(core_end, end)


def _compute_variants(
    sampling: SamplingParams, partition: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Yield the extent and ``variant`` of each ranked anchor that has a window, and the extents of periodic runs."""
    min_length = min(sampling.lengths)
    max_length = max(sampling.lengths)
    for block in batches.blocks(partition):
        anchors = Anchors(block["text"], sampling)
        ranked = block["ranked"].flatten()
        positions = (
            anchors.offsets[ragged.list_parent_indices(block["ranked"])]
            + ranked.field("position").to_numpy()
        )
        ranks = np.full(len(anchors.row), -1)
        ranks[np.searchsorted(anchors.position, positions)] = ranked.field("rank")
        selected = np.flatnonzero((ranks >= 0) & (anchors.first <= anchors.last))
        first = anchors.first[selected]
        last = anchors.last[selected]
        position = anchors.position[selected]
        core_end = anchors.cores(selected)[-1] + sampling.phrase_bytes
        # A longer window can repeat only if all its minimum-length windows can, so cap it at their contiguous run.
        run_ends = np.flatnonzero(np.append(first, -1)[1:] != last + 1)
        limit = np.minimum(
            last + max_length,
            last[run_ends].repeat(np.diff(run_ends, prepend=-1)) + min_length,
        )
        margin_hashes = _fingerprint_margins(
            hashing.SubstringHasher(anchors.data), first, position, core_end, limit
        )
        rows = anchors.row[selected]
        extent = np.stack([first, last, position, core_end, limit])
        variant = hashing.combine(margin_hashes, last - first)
        yield block["text_id"].take(rows), ranks[selected], *(
            extent - anchors.offsets[rows]
        ), variant

        rows, start, end = anchors.periodic_runs
        extent = np.stack([start, end, start, end, end])
        periodic = np.full(len(rows), _PERIODIC)
        yield block["text_id"].take(rows), periodic, *(
            extent - anchors.offsets[rows]
        ), periodic


def _flag_variants(batch: pa.RecordBatch) -> batches.Columns:
    """Flag anchors whose variant ``repeats`` or whose windows must be ``compared``. Expects rank and variant order.

    One anchor per variant is compared if its core has several variants and any of them is unique, or if the core
    may continue in an adjacent batch. A variant that is split across batches is simply compared with itself.
    """
    rank = batch["rank"].to_numpy()
    variant_offsets = ragged.run_offsets(rank, batch["variant"].to_numpy())
    core_offsets = ragged.run_offsets(rank)
    repeats = (np.diff(variant_offsets) > 1).repeat(np.diff(variant_offsets)) | (
        rank == _PERIODIC
    )
    unresolved = ~np.logical_and.reduceat(repeats, core_offsets[:-1]) & (
        np.diff(core_offsets) > 1
    )
    unresolved[[0, -1]] = True
    compared = (
        unresolved.repeat(np.diff(core_offsets))
        & (ragged.expand(np.diff(variant_offsets))[1] == 0)
        & (rank != _PERIODIC)
    )
    is_candidate = repeats | compared
    return (
        *batch.drop_columns("variant").filter(is_candidate).columns,
        repeats[is_candidate],
        compared[is_candidate],
    )


def _find_candidate_anchors(
    texts: DataFrame, sampling: SamplingParams, scratch: Scratch
) -> DataFrame:
    """Return, per ``text_id``, the ``anchors`` whose windows repeat or need to be compared."""
    cores = (
        rank_cores(texts, sampling, scratch).repartition("text_id").groupBy("text_id")
    )
    ranked = cores.agg(F.collect_list(F.struct("position", "rank")).alias("ranked"))
    schema = f"text_id long, rank long, {_EXTENT_SCHEMA}"
    with_texts = texts.select("text_id", "text").join(ranked.hint("merge"), "text_id")
    variants = batches.map_partitions(
        with_texts, partial(_compute_variants, sampling), f"{schema}, variant long"
    )
    partitioned = scratch.table(variants, "variants").repartitionByRange(
        "rank", "variant", "text_id", "position"
    )
    flagged = batches.map_partitions(
        partitioned.sortWithinPartitions("rank", "variant"),
        partial(map, _flag_variants),
        f"{schema}, repeats boolean, compared boolean",
    )
    anchor = F.struct(*flagged.drop("text_id").columns)
    return (
        flagged.repartition("text_id")
        .groupBy("text_id")
        .agg(
            F.collect_list(anchor).alias("anchors"),
            F.count_if("compared").alias("compared"),
        )
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_texts: int
) -> pa.Array:
    """Return the sorted spans of each text, merging overlapping and adjacent spans."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_gap = np.append(starts, np.iinfo(np.int64).max) > np.append(-1, ends)
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(num_texts + 1)), spans
    )


class _EdgeWindows:
    """The windows of a block's ``compared`` anchors. Their ``keys`` combine the core rank with the margin hash."""

    def __init__(self, lengths: Sequence[int], block: pa.RecordBatch) -> None:
        self._lengths = lengths
        self._block = block
        self._rows = ragged.list_parent_indices(block["anchors"])
        anchors, (data, offsets) = block["anchors"].flatten(), ragged.flatten_bytes(
            block["text"]
        )
        rank, *extent, self._repeats, compared = (
            field.to_numpy(zero_copy_only=False) for field in anchors.flatten()
        )
        self._first, self._last, position, core_end, self._limit = np.stack(
            extent
        ).astype(np.int64)
        self._sizes = np.diff(offsets)
        self._windows = []
        keys = []
        hasher = hashing.SubstringHasher(data)
        for length in lengths:
            anchor_idx, starts = ragged.expand_ranges(
                self._first, self._window_counts(length) * compared
            )
            bounds = np.stack(
                [starts, position[anchor_idx], core_end[anchor_idx], starts + length]
            )
            margin_hashes = _fingerprint_margins(
                hasher, *(bounds + offsets[self._rows][anchor_idx])
            )
            keys.append(hashing.combine(margin_hashes, rank[anchor_idx]))
            self._windows.append((anchor_idx, starts))
        self.keys = [np.concatenate(keys)]

    def _window_counts(self, length: int) -> np.ndarray:
        return np.maximum(
            np.minimum(self._last, self._limit - length) - self._first + 1, 0
        )

    def _spans(
        self, length: int, anchor_idx: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        """Merge the spans of the given windows with those of repeated variants and exact duplicate texts."""
        counts = self._window_counts(length)
        repeated = np.flatnonzero(self._repeats & (counts > 0))
        duplicates = np.flatnonzero(
            (self._block["copies"].to_numpy() > 1) & (self._sizes >= length)
        )
        return _merge_spans(
            np.concatenate([self._rows[anchor_idx], self._rows[repeated], duplicates]),
            np.concatenate([starts, self._first[repeated], np.zeros_like(duplicates)]),
            np.concatenate(
                [
                    starts + length,
                    (self._first + counts - 1 + length)[repeated],
                    self._sizes[duplicates],
                ]
            ),
            len(self._block),
        )

    def finish(self, lookup_results: Sequence[np.ndarray]) -> batches.Columns:
        """Return the digest and per-length spans of each text that contains a repeat."""
        split_points = np.cumsum([len(idx) for idx, _ in self._windows])[:-1]
        per_length = zip(
            self._lengths,
            self._windows,
            np.split(lookup_results[0] > 0, split_points),
            strict=True,
        )
        spans = [
            self._spans(length, idx[matched], starts[matched])
            for length, (idx, starts), matched in per_length
        ]
        affected = np.flatnonzero(
            sum(column.value_lengths().to_numpy() for column in spans)
        )
        return [column.take(affected) for column in (self._block["digest"], *spans)]


def _repeated_keys(counted: routing.Records) -> batches.Arrays:
    keys, counts = counted
    return {"keys": keys[counts > 1]}


def _probe_membership(shard: batches.Arrays, keys: np.ndarray) -> np.ndarray:
    return np.bincount(ragged.find_sorted(shard["keys"], keys)[0], minlength=len(keys))


def _find_spans_by_digest(
    docs: DataFrame, sampling: SamplingParams, scratch: Scratch
) -> DataFrame:
    """Materialize the texts that contain a repeat, with one column per length: ``spans_0``, ``spans_1``, etc."""
    with scratch_space(docs.sparkSession, "suffixes") as suffix_scratch:
        texts = deduplicate_texts(
            docs.filter(F.octet_length(text_or_empty()) >= min(sampling.lengths)),
            suffix_scratch,
        )
        candidates = texts.join(
            _find_candidate_anchors(texts, sampling, suffix_scratch).hint("merge"),
            "text_id",
            "left",
        )
        candidates = candidates.filter("copies > 1 OR anchors IS NOT NULL").drop(
            "text_id", "first_id", "n_bytes"
        )
        affected, (num_compared,) = scratch.measured_table(
            candidates, "affected", F.sum("compared")
        )
    make_windows = partial(_EdgeWindows, sampling.lengths)
    num_shards = math.ceil(
        (num_compared or 1)
        * len(sampling.lengths)
        * sampling.choices
        / 2
        / _WINDOWS_PER_SHARD
    )
    shards = sharded_tables.count_into_shards(
        affected, num_shards, lambda block: make_windows(block).keys[0], _repeated_keys
    )
    return sharded_tables.look_up(
        [sharded_tables.ShardedTable(shards, num_shards, _probe_membership)],
        affected,
        make_windows,
        ", ".join(
            [
                "digest binary",
                *(f"spans_{i} {SPANS_TYPE}" for i in range(len(sampling.lengths))),
            ]
        ),
        partial(keep, purpose="repeated-bytes"),
        staging.MAX_BROADCAST_BYTES,
    )


def find_repeats_by_length(docs: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """For each column name and length, add the maximal UTF-8 byte spans covered by repeated substrings of that length.

    Every occurrence counts, including the first, repeats within one text and self-overlapping repeats. Matches never
    cross text boundaries. Duplicate texts and rows are covered entirely if they meet the length; shorter, empty and
    null texts have no spans, and an empty input gives an empty result. The number of sorts is independent of the
    data. Even a very long text is loaded in full by a single task, using tens of bytes of memory per input byte.
    """
    if not lengths or not all(
        16 <= length < 1 << HOP_BITS for length in lengths.values()
    ):
        raise ValueError(
            f"Lengths must be at least 16 and below {1 << HOP_BITS}, got {lengths}"
        )
    with scratch_space(docs.sparkSession, "repeats") as scratch:
        spans_by_digest = _find_spans_by_digest(
            docs, SamplingParams(tuple(lengths.values())), scratch
        )
    repeats_col = unique_name("repeats")
    spans = {
        name: F.coalesce(F.col(repeats_col)[f"spans_{i}"], F.array())
        for i, name in enumerate(lengths)
    }
    return (
        join_by_digest(docs, spans_by_digest, repeats_col)
        .withColumns(spans)
        .drop(repeats_col)
    )


def find_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, column: str = "repeated_spans"
) -> DataFrame:
    """Add ``column`` with the spans from :func:`find_repeats_by_length` for the single length ``min_bytes``."""
    return find_repeats_by_length(docs, {column: min_bytes})


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of a text outside the sorted, disjoint spans. Spans may split a multi-byte character."""

    def concat_gaps(data: Column) -> Column:
        gaps = gaps_between(spans, F.length(data))
        segments = F.transform(
            gaps,
            lambda gap: F.substr(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "").cast("binary")

    return let(text.cast("binary"), concat_gaps)


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink each span so that it starts and ends on a UTF-8 character boundary."""

    def find_boundary(data: Column, position: Column, direction: int) -> Column:
        candidates = F.array([position + direction * distance for distance in range(4)])
        char_starts = F.filter(
            candidates,
            lambda pos: ~F.substr(data, pos + 1, F.lit(1)).between(b"\x80", b"\xbf"),
        )
        return F.coalesce(F.get(char_starts, 0), position)

    def shrink_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                find_boundary(data, span.start, 1), find_boundary(data, span.end, -1)
            ),
        )

    return let(text.cast("binary"), shrink_spans).cast(SPANS_TYPE)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text, preserving partially covered characters."""
    cleaned_text = remove_byte_spans(text, _align_to_char_boundaries(text, spans)).cast(
        "string"
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(text)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_bytes` from ``text``, using :func:`remove_text_spans`.

    A fully covered text becomes an empty string. Nulls and texts without spans are unchanged.
    """
    spans_col = unique_name("spans")
    with_spans = find_repeated_bytes(docs, min_bytes, spans_col)
    return with_spans.withColumn(
        "text", remove_text_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
