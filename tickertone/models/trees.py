"""Executor-side logic for per-symbol forests: train a batch of fully grown trees and count their votes.

All trees in a batch are grown level by level, so each level takes only a few vectorised operations.
Prediction rows are routed through the splits alongside the training rows, so trees are never stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CLASS_COUNT = 3

# Each training row is bit-packed into one integer for sorting. From high to low: (node, rank), bootstrap weight, class.
_CLASS_BITS = 2
_WEIGHT_BITS = 8


class _BootstrapSample(NamedTuple):
    """The in-bag training rows still active at the current level, and each node's total weight per class."""

    node: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    totals: np.ndarray


def _find_best_splits(
    sample: _BootstrapSample,
    ranks: np.ndarray,
    feature: np.ndarray,
    is_active: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the active nodes splittable on their ``feature``, with each best split's Gini purity and adjacent ranks."""
    train_size = ranks.shape[1]
    rows = np.flatnonzero(is_active[sample.node])
    node = sample.node[rows]
    sort_key = node * train_size + ranks[feature[node], sample.row[rows]]
    packed = np.sort(
        (sort_key << _WEIGHT_BITS | sample.weight[rows]) << _CLASS_BITS
        | sample.label[rows]
    )
    node, rank = np.divmod(packed >> (_CLASS_BITS + _WEIGHT_BITS), train_size)
    weight = (packed >> _CLASS_BITS) & ((1 << _WEIGHT_BITS) - 1)
    label = packed & ((1 << _CLASS_BITS) - 1)

    splits = np.flatnonzero((node[1:] == node[:-1]) & (rank[1:] != rank[:-1]))
    split_node = node[splits]
    totals = sample.totals * is_active
    node_offsets = np.cumsum(totals, axis=1) - totals
    left = np.stack(
        [
            np.cumsum(weight * (label == c))[splits] - node_offsets[c][split_node]
            for c in range(CLASS_COUNT)
        ]
    )
    right = totals.take(split_node, axis=1) - left
    purity = sum((side * side).sum(axis=0) / side.sum(axis=0) for side in (left, right))

    best_purity = np.zeros(len(is_active))
    np.maximum.at(best_purity, split_node, purity)
    best_indices = np.flatnonzero(purity == best_purity[split_node])
    nodes, first_indices = np.unique(split_node[best_indices], return_index=True)
    best_splits = splits[best_indices[first_indices]]
    return nodes, best_purity[nodes], rank[best_splits], rank[best_splits + 1]


def _choose_splits(
    sample: _BootstrapSample,
    sorted_values: np.ndarray,
    ranks: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split flag, feature and threshold for each node at the current level.

    Each node evaluates the first ``isqrt(feature_count)`` features in ``candidates``, and only
    tries more if it has not yet found a valid split.
    """
    feature_count = len(sorted_values)
    node_count = sample.totals.shape[1]
    purity = np.zeros(node_count)
    feature = np.zeros(node_count, dtype=np.int64)
    threshold = np.zeros(node_count)
    is_active = np.count_nonzero(sample.totals, axis=0) > 1
    for attempt, candidate in enumerate(candidates.T):
        if attempt >= math.isqrt(feature_count):
            is_active &= purity == 0
        if not is_active.any():
            break
        nodes, candidate_purity, left_rank, right_rank = _find_best_splits(
            sample, ranks, candidate, is_active
        )
        improved = candidate_purity > purity[nodes]
        nodes = nodes[improved]
        purity[nodes], feature[nodes] = candidate_purity[improved], candidate[nodes]
        low = sorted_values[feature[nodes], left_rank[improved]]
        high = sorted_values[feature[nodes], right_rank[improved]]
        midpoint = low / 2 + high / 2
        threshold[nodes] = np.where(midpoint < high, midpoint, low)
    return purity > 0, feature, threshold


def forest_votes(
    features: np.ndarray, labels: np.ndarray, seed: int, tree_indices: Sequence[int]
) -> np.ndarray:
    """Grow bootstrapped trees until their leaves are pure and return vote counts per row of ``features`` and class.

    The first ``len(labels)`` rows are the training set. Each tree's random state depends only on the seed
    and the tree index, so a tree is unaffected by which others are in the same batch.
    """
    rngs = [np.random.default_rng([seed, index]) for index in tree_indices]
    train_size, tree_count, (row_count, feature_count) = (
        len(labels),
        len(rngs),
        features.shape,
    )
    sorted_values = np.sort(features[:train_size].T, axis=1)
    ranks = np.stack(
        [
            np.searchsorted(sorted_column, column)
            for sorted_column, column in zip(
                sorted_values, features[:train_size].T, strict=True
            )
        ]
    )
    bootstrap_weights = np.zeros((tree_count, row_count), dtype=np.int64)
    bootstrap_weights[:, :train_size] = [
        rng.multinomial(train_size, np.full(train_size, 1 / train_size)) for rng in rngs
    ]
    node, row = np.divmod(np.arange(tree_count * row_count), row_count)
    weight = bootstrap_weights.ravel()
    node_to_tree = np.arange(tree_count)
    votes = np.zeros(row_count * CLASS_COUNT, dtype=np.int64)
    while node_count := len(node_to_tree):
        in_bag = np.flatnonzero(weight)
        label = labels[row[in_bag]]
        totals = np.bincount(
            label * node_count + node[in_bag], weight[in_bag], CLASS_COUNT * node_count
        )
        sample = _BootstrapSample(
            node[in_bag],
            row[in_bag],
            weight[in_bag],
            label,
            totals.astype(np.int64).reshape(CLASS_COUNT, -1),
        )
        nodes_per_tree = zip(*np.unique(node_to_tree, return_counts=True), strict=True)
        random_keys = np.concatenate(
            [
                rngs[tree].random((count, feature_count))
                for tree, count in nodes_per_tree
            ]
        )
        is_split, feature, threshold = _choose_splits(
            sample, sorted_values, ranks, random_keys.argsort(axis=1)
        )

        in_split_node = is_split[node]
        leaf_class = sample.totals.argmax(axis=0)[node[~in_split_node]]
        votes += np.bincount(
            row[~in_split_node] * CLASS_COUNT + leaf_class, minlength=len(votes)
        )
        node = node[in_split_node]
        row = row[in_split_node]
        weight = weight[in_split_node]
        node = 2 * (np.cumsum(is_split) - 1)[node] + (
            features[row, feature[node]] > threshold[node]
        )
        node_to_tree = node_to_tree[is_split].repeat(2)
    return votes.reshape(row_count, CLASS_COUNT)
