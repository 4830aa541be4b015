"""Exact top-k inner product search over dense integer vectors, with norm-based and coordinate-based pruning.

A row can meet an anchor's threshold only if their cosine similarity is at least the threshold divided by the
product of their norms. This bounds the angle between them, and hence the difference between their angles to any
axis, which restricts each coordinate of the row's unit vector to a feasible range. A bucket indexes its unit
vectors in one sorted list per coordinate, so each range is a contiguous slice. Rows within the ranges of all of
the anchor's *focus* coordinates (the largest by magnitude) are candidates, which are then verified exactly.

The ranges narrow as thresholds approach the product of the norms. Pruning is ineffective for nearly orthogonal
vectors with equal norms, in which case verification falls back to a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm import lemp, ragged

_FOCUS_COORDINATES = 4
# Near an angle of 0, arccos amplifies a rounding error to its square root.
_ANGLE_TOLERANCE = 1e-6
# Above this fraction of candidate pairs, dense matrix multiplication is cheaper than gathering the pairs.
_SPARSE_FRACTION = 1 / 64


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or zero-padded to ``width`` (default: the longest list)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=1)), np.int64)
    rows, columns = ragged.expand(lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _norms_and_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return norms, matrix / np.maximum(norms, 1)[:, None]


class AnchorVectors:
    """A ``matrix`` of anchors with their norms (``lengths``), ``focus`` coordinates and ``angles`` to those axes."""

    def __init__(self, ids: np.ndarray, labels: pa.Array, matrix: np.ndarray) -> None:
        self.ids = ids
        self.labels = labels.dictionary_encode()
        self.matrix = matrix
        self.lengths, directions = _norms_and_directions(matrix)
        self.focus = np.argsort(-np.abs(directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ].copy()
        self.angles = np.arccos(
            np.clip(np.take_along_axis(directions, self.focus, axis=1), -1, 1)
        )


@dataclass(frozen=True)
class Probes:
    """Top-k queries, each with an anchor and inclusive lower and upper score bounds. ``anchors`` must be sorted."""

    anchors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    same_label: bool
    k: int


class LengthBucket:
    """Vectors with similar norms, indexed by one sorted list per coordinate of their unit vectors."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        norms, directions = _norms_and_directions(matrix)
        self._shortest = norms.min()
        self._longest = norms.max()
        # Coordinates are in [-1, 1], so offsetting successive lists by 4 lets them be sorted as one array.
        shifted = (directions + 4 * np.arange(matrix.shape[1])).T.ravel()
        order = np.argsort(shifted)
        self._lists = shifted[order]
        self._places = np.empty(matrix.shape[::-1], np.int32)
        self._places.ravel()[order] = np.arange(len(order))

    def candidates(
        self, anchors: AnchorVectors, indices: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask per selected anchor of the rows within the feasible ranges of all its focus coordinates."""
        # The largest norm gives the loosest bound for a positive threshold, and the smallest for a negative one.
        norm_products = anchors.lengths[indices] * np.where(
            thresholds > 0, self._longest, self._shortest
        )
        cosines = np.where(
            norm_products > 0, thresholds / np.maximum(norm_products, 1), -1
        )
        max_angle = np.arccos(np.clip(cosines, -1, 1))[:, None] + _ANGLE_TOLERANCE
        angles = anchors.angles[indices]
        focus = anchors.focus[indices]
        lower = np.cos(np.minimum(angles + max_angle, np.pi))
        upper = np.cos(np.maximum(angles - max_angle, 0))
        starts = np.searchsorted(
            self._lists, lower + 4 * focus - lemp.SCORE_TOLERANCE
        ).astype(np.int32)
        stops = np.searchsorted(
            self._lists, upper + 4 * focus + lemp.SCORE_TOLERANCE
        ).astype(np.int32)
        is_candidate = np.ones((len(indices), len(self._matrix)), bool)
        for coordinates, start, stop in zip(focus.T, starts.T, stops.T, strict=True):
            selective = np.flatnonzero(stop - start < len(self._matrix))
            ranks = self._places[coordinates[selective]]
            is_candidate[selective] &= (ranks >= start[selective, None]) & (
                ranks < stop[selective, None]
            )
        return is_candidate

    def matches(
        self, anchors: AnchorVectors, indices: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, row index and exact score of every pair that meets the anchor's threshold."""
        candidates = self.candidates(anchors, indices, thresholds)
        matrix = anchors.matrix[indices]
        if np.count_nonzero(candidates) <= _SPARSE_FRACTION * candidates.size:
            anchor_idx, row_idx = np.nonzero(candidates)
            scores = np.einsum("ij,ij->i", matrix[anchor_idx], self._matrix[row_idx])
        else:
            # float64 represents integers below 2 ** 53 exactly, and no partial sum exceeds the product of the norms.
            dtype = (
                np.float64
                if anchors.lengths[indices].max() * self._longest < 2**52
                else np.int64
            )
            products = matrix.astype(dtype) @ self._matrix.T.astype(dtype)
            anchor_idx, row_idx = np.nonzero(
                candidates & (products >= thresholds[:, None].astype(dtype))
            )
            scores = products[anchor_idx, row_idx].astype(np.int64)
        meets_threshold = scores >= thresholds[anchor_idx]
        return (
            indices[anchor_idx[meets_threshold]],
            row_idx[meets_threshold],
            scores[meets_threshold],
        )


def search(
    anchors: AnchorVectors, probes: Probes, partition: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the probe, id and score of each probe's top-k rows in a partition.

    Expects ``vec_id``, ``label``, ``vector`` and ``length`` columns. Rows with the anchor's own id are excluded.
    """
    top_k = lemp.TopKAccumulator(probes.floors, probes.k)
    group_offsets = ragged.run_offsets(probes.anchors)
    queries = probes.anchors[group_offsets[:-1]]
    probe_offsets = np.searchsorted(probes.anchors, np.arange(len(anchors.ids) + 1))
    anchor_labels = anchors.labels.indices.to_numpy()
    for batch in lemp.bucket_by_length(partition):
        thresholds = np.minimum.reduceat(top_k.thresholds, group_offsets[:-1])
        upper_bounds = (
            anchors.lengths[queries]
            * batch["length"].to_numpy().max()
            * (1 + lemp.SCORE_TOLERANCE)
        )
        active = np.flatnonzero(upper_bounds >= thresholds)
        ids = batch["vec_id"].to_numpy()
        if not len(active):
            continue
        bucket = LengthBucket(to_matrix(batch["vector"], anchors.matrix.shape[1]))
        labels = (
            pc.index_in(batch["label"], anchors.labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        for chunk in lemp.chunk_queries(active):
            anchor_idx, row_idx, scores = bucket.matches(
                anchors, queries[chunk], thresholds[chunk]
            )
            is_eligible = (
                (labels[row_idx] == anchor_labels[anchor_idx]) == probes.same_label
            ) & (ids[row_idx] != anchors.ids[anchor_idx])
            pair_idx, probe_idx = ragged.expand_ranges(
                probe_offsets[anchor_idx],
                np.diff(probe_offsets)[anchor_idx] * is_eligible,
            )
            in_range = scores[pair_idx] <= probes.ceilings[probe_idx]
            top_k.offer(
                probe_idx[in_range],
                ids[row_idx[pair_idx[in_range]]],
                scores[pair_idx[in_range]],
            )
    return top_k.rows()
