"""Partition-based index for the exact Jaccard similarity join.

Shingle sets are grouped into size bands, and within a band each shingle is hashed to one of a fixed number
of segments. Two similar sets differ in at most ``H`` shingles, so a pair can be pruned once lookups prove ``H + 1``
differences. A mismatched segment counts as one difference, or two if it is more than one deletion away
(Deng et al., *An Efficient Partition Based Method for Exact Set Similarity Joins*, 2015).

1. Count segment frequencies and prune texts with at least ``H + 1`` unique segments.
2. Build an inverted index of the remaining texts' segments and their one-deletion neighbourhoods.
3. Allocate each text's ``H + 1`` lookups to the shortest posting lists, which avoids boilerplate.
4. Verify candidate pairs against their full shingle sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import batches, hashing, ragged
from tickertone.llm.staging import (
    Scratch,
    broadcast_if_small,
    key_bitmap,
    might_contain,
)
from tickertone.llm.texts import deduplicate_texts

# Each band is identified by its maximum set size.
_BANDS = np.unique(np.ceil(1.5 ** np.arange(53))).astype(np.int64)
_PARITY_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a Jaccard similarity of at least ``threshold`` over shingles of ``shingle_words`` words.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word and the threshold must lie in (0, 1], got {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return each band's segment count: its maximum set difference plus slack for choosing cheaper lookups."""
        numerator, denominator = self.ratio
        max_differences = band * (denominator - numerator) // numerator
        return max_differences + max_differences // 7 + 3

    def differences_to_larger(self, size: Column) -> Column:
        """Return the maximum symmetric difference between a set and a similar set of any size."""
        numerator, denominator = self.ratio
        return F.call_function(
            "div", size.cast("long") * (denominator - numerator), F.lit(numerator)
        )

    def differences_to_smaller(self, size: Column, band: Column) -> Column:
        """Return the maximum symmetric difference from a similar set of equal or smaller size in ``band``."""
        numerator, denominator = self.ratio
        return F.call_function(
            "div",
            (size.cast("long") + F.least(size, band)) * (denominator - numerator),
            F.lit(denominator + numerator),
        )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle fingerprints, and the set size per text."""
    word_hashes, offsets = hashing.word_fingerprints(texts, lower_ascii=True)
    window_hashes = hashing.sliding_reduce(word_hashes, shingle_words)
    per_text = [
        (
            np.sort(window_hashes[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else hashing.combine(
                hashing.sliding_reduce(word_hashes[start:stop], stop - start),
                stop - start,
            )
        )
        for start, stop in itertools.pairwise(offsets.tolist())
    ]
    shingles = np.concatenate(per_text)
    row_indices = np.repeat(np.arange(len(per_text)), list(map(len, per_text)))
    run_starts = ragged.run_offsets(shingles, row_indices)[:-1]
    return shingles[run_starts], np.bincount(
        row_indices[run_starts], minlength=len(per_text)
    )


class _SegmentedSets:
    """Shingle sets split into segments, once per band that could contain a match of equal or smaller size.

    A segment key is the sum of its shingles plus a positional seed, so a deletion key takes one subtraction.
    """

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity
    ) -> None:
        numerator, denominator = similarity.ratio
        min_band_indices = np.searchsorted(_BANDS, -(-sizes * numerator // denominator))
        self.rows, band_offsets = ragged.expand(
            np.searchsorted(_BANDS, sizes) - min_band_indices + 1
        )
        self.bands = _BANDS[min_band_indices[self.rows] + band_offsets]
        self.counts = similarity.segments(self.bands)
        self.split_of_segment, self.numbers = ragged.expand(self.counts)
        split_ids, positions = ragged.expand(sizes[self.rows])
        self.shingles = shingles[
            ragged.lengths_to_offsets(sizes)[self.rows][split_ids] + positions
        ]
        segment_numbers = (self.shingles >> 33).view(np.int64) * self.counts[
            split_ids
        ] >> 31
        self.segment_of_shingle = (
            ragged.lengths_to_offsets(self.counts)[split_ids] + segment_numbers
        )
        self.keys = hashing.combine(
            hashing.mix(self.bands)[self.split_of_segment], self.numbers
        )
        np.add.at(self.keys, self.segment_of_shingle, self.shingles)


def _non_empty_segment_keys(
    similarity: Similarity, batch: pa.RecordBatch
) -> batches.Columns:
    """Return the keys of all non-empty segments, plus a unique negative sentinel key per text and band."""
    shingles, sizes = _build_shingle_sets(batch["text"], similarity.shingle_words)
    segmented = _SegmentedSets(shingles, sizes, similarity)
    text_ids = batch["text_id"].to_numpy()
    non_empty = np.flatnonzero(np.bincount(segmented.segment_of_shingle))
    keys = np.concatenate(
        [~text_ids[segmented.rows], (segmented.keys[non_empty] >> 1).view(np.int64)]
    )
    split_ids = np.concatenate(
        [np.arange(len(segmented.rows)), segmented.split_of_segment[non_empty]]
    )
    return (
        keys,
        segmented.bands[split_ids],
        text_ids[segmented.rows][split_ids],
        sizes[segmented.rows][split_ids],
    )


def _prefilter_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's set ``size``, unique segment count (``own_segments``) and candidate flag (``may_link``)."""
    size = F.col("size")
    band = F.col("band")
    num_unique = F.col("count") - 1
    segments = batches.map_texts(
        texts.select("text_id", "text"),
        partial(_non_empty_segment_keys, similarity),
        "key long, band int, text_id long, size int",
    )
    key_counts = segments.groupBy("key", band).agg(
        F.min("text_id").alias("text_id"),
        F.min(size).alias("size"),
        F.count("*").alias("holders"),
    )
    max_differences = F.when(
        size <= band, similarity.differences_to_larger(size)
    ).otherwise(similarity.differences_to_smaller(size, band))
    return (
        key_counts.filter("holders = 1")
        .groupBy("text_id", size, band)
        .count()
        .groupBy("text_id", size)
        .agg(
            F.min(num_unique).alias("own_segments"),
            F.bool_or((num_unique <= max_differences) & (size > 0)).alias("may_link"),
        )
    )


def _sets_with_parities(
    similarity: Similarity, batch: pa.RecordBatch
) -> batches.Columns:
    """Return each text's shingle set and a parity bitmap in which each shingle toggles one bit."""
    shingles, sizes = _build_shingle_sets(batch["text"], similarity.shingle_words)
    parities = np.zeros(len(sizes) * _PARITY_WORDS, np.uint64)
    parity_indices = ragged.expand(sizes)[0] * _PARITY_WORDS + (
        (shingles >> 6) % _PARITY_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(parities, parity_indices, 1 << (shingles & 63))
    return (
        batch["text_id"],
        batch["own_segments"],
        sizes,
        pa.LargeListArray.from_arrays(
            ragged.lengths_to_offsets(sizes), shingles.view(np.int64)
        ),
        pa.FixedSizeListArray.from_arrays(parities.view(np.int64), _PARITY_WORDS),
    )


def _build_index_entries(
    similarity: Similarity, sets: pa.RecordBatch, key_filter: np.ndarray | None
) -> batches.Columns:
    """Build index entries for all segments, including empty ones, and their one-deletion variants."""
    sizes = sets["size"].to_numpy().astype(np.int64)
    segmented = _SegmentedSets(
        sets["shingles"].flatten().to_numpy().view(np.uint64), sizes, similarity
    )
    keys = (
        np.concatenate(
            [
                segmented.keys,
                segmented.keys[segmented.segment_of_shingle] - segmented.shingles,
            ]
        )
        >> 1
    )
    selected = (
        np.arange(len(keys))
        if key_filter is None
        else np.flatnonzero(might_contain(keys, key_filter))
    )
    segment_ids = np.concatenate(
        [np.arange(len(segmented.keys)), segmented.segment_of_shingle]
    )[selected]
    split_ids = segmented.split_of_segment[segment_ids]
    split_cols = [
        sets["text_id"].to_numpy()[segmented.rows],
        sizes[segmented.rows],
        segmented.bands,
        segmented.counts,
    ]
    return (
        keys[selected],
        selected < len(segmented.keys),
        segmented.numbers[segment_ids],
        *(column[split_ids] for column in split_cols),
    )


def _find_shared_entries(
    sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return the index entries whose key may match another text, with the lengths of the key's two posting lists.

    A set is ``indexed`` only in its own band. In lower bands it only probes for smaller matches.
    """

    def build_entries(key_filter: Broadcast | None) -> DataFrame:
        def index_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[batches.Columns]:
            for block in batches.blocks(
                partition, batches.SLICE_BYTES // 8, of="shingles"
            ):
                yield _build_index_entries(
                    similarity, block, key_filter and key_filter.value
                )

        schema = "key long, whole boolean, segment int, text_id long, size int, band int, segments int"
        entries = batches.map_partitions(
            sets.select("text_id", "size", "shingles"), index_partition, schema
        )
        return entries.withColumn("indexed", F.col("size") <= F.col("band"))

    is_whole = F.col("whole")
    is_indexed = F.col("indexed")
    key_counts = (
        build_entries(None)
        .groupBy("key")
        .agg(
            F.count_if(is_indexed & is_whole).alias("whole_list"),
            F.count_if(is_indexed & ~is_whole).alias("deletion_list"),
            (F.bool_or(is_whole) & (F.count("*") > 1)).alias("is_shared"),
        )
    )
    list_lengths = scratch.table(
        key_counts.filter("is_shared").drop("is_shared"), "lengths"
    )
    # Most entries are deletion variants that match no segment. Prefilter with the bitmap to avoid shuffling them.
    with key_bitmap(list_lengths, "key") as shared_keys:
        return scratch.table(
            build_entries(shared_keys).join(list_lengths.hint("merge"), "key"),
            "entries",
        )


def _allocate_lookups(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Select the posting lists each text must probe. A deletion list's ID is the bitwise complement of its key.

    Each segment has two lookup steps, each accounting for one difference: exact matches, then matches one
    deletion away. A text needs only ``H + 1`` steps, so those with the longest posting lists are skipped.
    Steps with no matches have zero cost and need no row.
    """
    key = F.col("key")
    is_whole = F.col("whole")
    whole_list_length = F.col("whole_list")
    group_cols = ["text_id", "band", "size", "segments"]
    exact_length = F.when(
        is_whole, whole_list_length - F.col("indexed").cast("int")
    ).otherwise(0)
    near_length = F.when(is_whole, F.col("deletion_list")).otherwise(whole_list_length)
    exact_lists = F.collect_list(F.when(exact_length > 0, key))
    near_lists = F.collect_list(
        F.when(near_length > 0, F.when(is_whole, F.bitwise_not(key)).otherwise(key))
    )
    # Step 2 is only valid together with step 1, so its cost must never be lower.
    near_cost = F.greatest(F.sum(exact_length), F.sum(near_length))
    steps = F.array(
        F.struct(
            F.sum(exact_length).alias("cost"),
            F.lit(1).alias("step"),
            exact_lists.alias("lists"),
        ),
        F.struct(
            near_cost.alias("cost"), F.lit(2).alias("step"), near_lists.alias("lists")
        ),
    )
    by_cost_desc = Window.partitionBy(group_cols).orderBy(
        F.desc("cost"), F.desc("step"), F.desc("segment")
    )
    num_skippable = (
        2 * F.col("segments")
        - similarity.differences_to_smaller(F.col("size"), F.col("band"))
        - 1
    )
    return (
        entries.repartition(*group_cols)
        .groupBy(*group_cols, "segment")
        .agg(steps.alias("steps"))
        .select(*group_cols, "segment", F.inline("steps"))
        .withColumn("is_needed", F.row_number().over(by_cost_desc) > num_skippable)
        .filter("is_needed")
        .select(F.explode("lists").alias("list"), "text_id")
    )


class SegmentIndex:
    """Inverted index with the ``sizes`` of all distinct texts, candidate shingle ``sets`` and posting list ``members``.

    A member probes its ``list`` if ``reads`` is true, and is indexed in it otherwise. Every similar pair
    shares at least one posting list, with the larger set on the probe side.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity, scratch: Scratch
    ) -> None:
        self.similarity = similarity
        self.scratch = scratch
        self.texts = deduplicate_texts(docs, scratch)
        self.sizes = scratch.table(_prefilter_texts(self.texts, similarity), "sizes")
        candidate_texts = self.texts.join(
            broadcast_if_small(self.sizes.filter("may_link")), "text_id"
        )
        sets = batches.map_texts(
            candidate_texts.select("text_id", "own_segments", "text"),
            partial(_sets_with_parities, similarity),
            "text_id long, own_segments long, size int, shingles array<long>, parities array<long>",
        )
        self.sets = scratch.table(sets, "sets")
        self._profiles = broadcast_if_small(self.sets.drop("shingles"))
        entries = _find_shared_entries(self.sets, similarity, scratch)
        lookups = scratch.table(_allocate_lookups(entries, similarity), "lookups")
        list_id = F.when(F.col("whole"), F.col("key")).otherwise(F.bitwise_not("key"))
        postings = entries.filter("indexed").select(list_id.alias("list"), "text_id")
        probed = postings.join(
            broadcast_if_small(
                scratch.table(lookups.select("list").distinct(), "lists")
            ),
            "list",
        )
        postings = scratch.table(probed, "listed").withColumn("reads", F.lit(False))
        self.members = lookups.withColumn("reads", F.lit(True)).unionByName(postings)

    def with_profiles(self, members: DataFrame) -> DataFrame:
        """Add a ``profile`` struct for approximate comparison. ``members`` must have a ``component`` column."""
        profile = F.struct(
            "text_id", "component", "size", "own_segments", "parities"
        ).alias("profile")
        return members.join(self._profiles, "text_id").select(*members.columns, profile)

    def candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return candidate profile pairs of a probe (``one``) and a posting (``other``) from the same list.

        Each differing shingle flips at most one parity bit, so Hamming distance prunes most dissimilar pairs
        in the join. Pairs in the same component are also excluded.
        """
        numerator, denominator = self.similarity.ratio
        probe, posting = F.col("one"), F.col("other")
        hamming_distance = sum(
            F.bit_count(probe.parities[i].bitwiseXOR(posting.parities[i]))
            for i in range(_PARITY_WORDS)
        )
        is_close = F.col("flipped") * (denominator + numerator) <= (
            probe.size.cast("long") + posting.size
        ) * (denominator - numerator)
        return (
            probes.select("list", F.col("profile").alias("one"))
            .join(
                postings.select("list", F.col("profile").alias("other")).hint("merge"),
                "list",
            )
            .withColumn("flipped", hamming_distance)
            .filter((probe.component != posting.component) & is_close)
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(left, right)`` pairs whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = self.similarity.ratio
        pairs = self.scratch.table(pairs, "candidates")
        candidate_ids = broadcast_if_small(
            pairs.select(F.explode(F.array("left", "right")).alias("text_id"))
        )
        sets = self.sets.join(candidate_ids, "text_id", "left_semi").select(
            "text_id", "shingles"
        )
        for side in ("left", "right"):
            pairs = pairs.join(sets.toDF(side, f"{side}_set").hint("merge"), side)
        return (
            pairs.withColumn(
                "n_shared",
                F.size(F.array_intersect("left_set", "right_set")).cast("long"),
            )
            .withColumn(
                "n_union", F.size("left_set") + F.size("right_set") - F.col("n_shared")
            )
            .filter(F.col("n_shared") * denominator >= F.col("n_union") * numerator)
            .select("left", "right")
        )
