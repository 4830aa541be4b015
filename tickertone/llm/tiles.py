"""Verify candidate pairs from the index's posting lists, once per pair and with bounded work per task.

Pages generated from one template fall just short of the similarity threshold, and each pair of them shares dozens
of long posting lists. Joining on the lists would compare a pair once per shared list and process each list in a
single task. Instead, every text is assigned to exactly one *tile* with other texts from its cluster, and the lists
only determine the candidate tile pairs. Each tile pair is compared once by multiplying the shingle incidence
matrices, which gives exact intersection sizes. Tasks output only the links between similar texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged
from tickertone.llm.segment_index import SegmentIndex, Similarity
from tickertone.llm.staging import broadcast_if_small
from tickertone.operators.joins import join_skewed

# Texts are hash-partitioned into tiles whose average size stays within these limits.
TILE_TEXTS = 512
TILE_SHINGLES = 1 << 19
TILE_PAIRS_PER_TASK = 256

_TILE_PAIRS_PER_JOIN_KEY = 100_000
_SHINGLES_PER_PRODUCT = 2048
_FIELD_TYPES = (np.int64, np.int64, np.int64, np.int64, np.int32, np.uint16)


class Tile(NamedTuple):
    """A group of texts with an inverted index: ``offsets`` maps the sorted ``shingles`` to texts in ``holders``."""

    text_ids: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray

    def incidence(self, indices: np.ndarray) -> np.ndarray:
        """Return the shingle-by-text incidence matrix for the shingles at the given indices."""
        rows, entries = ragged.expand_ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        matrix = np.zeros((len(indices), len(self.sizes)), np.float32)
        matrix[rows, self.holders[entries]] = 1
        return matrix


class Links(NamedTuple):
    """Pairs of similar texts, as indices into the ``left`` and ``right`` tiles, with their Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


Report = Callable[[Tile, Tile, Links], batches.Columns]


def _serialize_tile(texts: pa.StructArray) -> list[bytes]:
    text_ids, components, shingle_sets = texts.flatten()
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles, kind="stable")
    offsets = ragged.run_offsets(shingles[order])
    index = (
        shingles[order[offsets[:-1]]],
        offsets,
        ragged.list_parent_indices(shingle_sets)[order],
    )
    fields = zip(
        (text_ids, components, shingle_sets.value_lengths(), *index),
        _FIELD_TYPES,
        strict=True,
    )
    return [np.asarray(values).astype(dtype).tobytes() for values, dtype in fields]


def _find_links(one: Tile, other: Tile, similarity: Similarity) -> Links:
    if one is other:
        left_idx = right_idx = np.flatnonzero(np.diff(one.offsets) > 1)
    else:
        left_idx, right_idx = ragged.find_sorted(other.shingles, one.shingles)
    intersection = np.zeros((len(one.sizes), len(other.sizes)), np.int64)
    for start in range(0, len(left_idx), _SHINGLES_PER_PRODUCT):
        chunk = slice(start, start + _SHINGLES_PER_PRODUCT)
        intersection += (
            one.incidence(left_idx[chunk]).T @ other.incidence(right_idx[chunk])
        ).astype(np.int64)
    (numerator, denominator), union = (
        similarity.ratio,
        one.sizes[:, None] + other.sizes - intersection,
    )
    is_similar = intersection * denominator >= union * numerator
    pairs = np.nonzero(np.triu(is_similar, 1) if one is other else is_similar)
    return Links(*pairs, intersection[pairs] / union[pairs])


def _compare_tiles(
    similarity: Similarity, report: Report, partition: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Compare the tiles of each candidate pair. A pair with only one tile is a self-comparison."""
    rows = (row for batch in partition for row in batch.to_pylist())
    for _, pair_rows in groupby(rows, itemgetter("left", "right")):
        tiles = [
            Tile(*map(np.frombuffer, row["content"], _FIELD_TYPES)) for row in pair_rows
        ]
        if len((links := _find_links(tiles[0], tiles[-1], similarity)).left):
            yield report(tiles[0], tiles[-1], links)


def every_link(one: Tile, other: Tile, links: Links) -> batches.Columns:
    """Return both text ids and the Jaccard similarity of each link."""
    return one.text_ids[links.left], other.text_ids[links.right], links.jaccard


def spanning_links(one: Tile, other: Tile, links: Links) -> batches.Columns:
    """Reduce the links to a spanning forest over their components, emitting at most one pair per component."""
    nodes, node_idx = np.unique(
        np.concatenate([one.components, other.components]), return_inverse=True
    )
    left = node_idx[links.left]
    right = node_idx[len(one.sizes) + links.right]
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        low = np.minimum(left, right)[unmerged]
        high = np.maximum(left, right)[unmerged]
        np.minimum.at(roots, high, low)
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        left, right = roots[low], roots[high]
    merged = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[merged], nodes[roots[merged]]


def _assign_tiles(index: SegmentIndex, members: DataFrame) -> DataFrame:
    """Assign each text a ``tile`` by the leading component of its longest posting list, so clusters span few tiles.

    A leading component large enough to fill a tile gets dedicated tiles, which need not be compared with each other.
    """
    home = F.max_by("leading", F.struct("open_pairs", "list")).alias("home")
    texts = (
        members.groupBy("text_id", "component")
        .agg(home)
        .join(index.sets.select("text_id", "size"), "text_id")
    )
    in_leading = F.col("component") == F.col("home")
    weight = F.greatest("size", F.lit(TILE_SHINGLES // TILE_TEXTS))
    leading_weight = F.sum(F.when(in_leading, weight))
    dedicated_weight = F.when(leading_weight > TILE_SHINGLES, leading_weight)
    tile_counts = texts.groupBy("home").agg(
        F.ceil(dedicated_weight / TILE_SHINGLES).alias("own_tiles"),
        F.ceil((F.sum(weight) - F.zeroifnull(dedicated_weight)) / TILE_SHINGLES).alias(
            "other_tiles"
        ),
    )
    own_bucket, other_bucket = (
        F.pmod(F.xxhash64("text_id"), count_col)
        for count_col in ("own_tiles", "other_tiles")
    )
    tile = F.xxhash64(
        "home", F.coalesce(F.when(in_leading, own_bucket), -1 - other_bucket)
    ).alias("tile")
    return join_skewed(texts, tile_counts, ["home"]).select(
        "text_id", "component", tile
    )


def _candidate_tile_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct ``(left, right)`` tile pairs to compare.

    Probe members (``reads``) outside a posting list's leading component are paired with all of the list's indexed
    members; those inside it are paired only with members outside it. Lists with very many pairs are salted to
    spread their probes over multiple join keys.
    """
    num_salts = F.ceil(
        F.col("open_pairs") / (TILE_TEXTS**2 * _TILE_PAIRS_PER_JOIN_KEY)
    ).alias("parts")
    in_leading = (F.col("component") == F.col("leading")).alias("in_leading")
    tiles = members.select("list", "reads", in_leading, "tile", num_salts).distinct()
    probes = tiles.filter("reads").select(
        "list", "in_leading", F.pmod("tile", "parts"), "tile"
    )
    sides = F.explode(
        F.when(F.col("in_leading"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    indexed = (
        tiles.filter("NOT reads")
        .withColumn("side", sides)
        .select("list", "side", salts, "tile")
    )
    join_keys = ["list", "side", "part"]
    return (
        probes.toDF(*join_keys, "one")
        .join(indexed.toDF(*join_keys, "other").hint("merge"), join_keys)
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )


def compare_in_tiles(
    index: SegmentIndex, members: DataFrame, report: Report, schema: str
) -> DataFrame:
    """Compare each candidate tile pair and return the rows that ``report`` builds from its links.

    ``members`` is a materialized table of posting list members with their ``component``, plus the list's
    ``leading`` component and ``open_pairs`` count.
    """
    scratch = index.scratch
    assignments = broadcast_if_small(
        scratch.table(_assign_tiles(index, members), "placed")
    )
    text = F.struct("text_id", "component", "shingles")
    grouped = (
        index.sets.join(assignments, "text_id")
        .repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list(text))
    )

    def serialize_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        return (
            (tile_ids, [_serialize_tile(texts.values) for texts in contents])
            for tile_ids, contents in partition
        )

    tiles = batches.map_partitions(
        grouped, serialize_partition, "tile long, content array<binary>"
    )
    tiles = scratch.table(tiles, "tiles", large_rows=True)
    candidate_pairs = _candidate_tile_pairs(
        members.drop("component").join(assignments, "text_id")
    )
    pairs, (num_pairs,) = scratch.measured_table(
        candidate_pairs, "meetings", F.count("*")
    )
    exploded_pairs = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("left", "right")))
    )
    num_partitions = max(
        math.ceil(num_pairs / TILE_PAIRS_PER_TASK),
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = exploded_pairs.join(tiles.hint("merge"), "tile").repartition(
        num_partitions, "left", "right"
    )
    compare = partial(_compare_tiles, index.similarity, report)
    return batches.map_partitions(
        partitioned.sortWithinPartitions("left", "right"), compare, schema
    )
