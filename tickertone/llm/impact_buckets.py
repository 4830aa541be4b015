"""Exact top-k search over sparse, non-negative impact vectors, one norm bucket at a time.

1. Skip a bucket if the query norm times the bucket's maximum norm is below the query's threshold (Cauchy-Schwarz).
2. Bound each term's contribution using its maximum impact in the bucket. Defer the lowest-bound terms whose bounds
   sum to less than the threshold, and scan only the posting lists of the remaining *focus* terms.
3. Keep a document as a candidate if its focus score plus a residual bound reaches the threshold. That bound is the
   smaller of the summed coordinate bounds and the Cauchy-Schwarz bound on the remaining coordinates.
4. Score the candidates on all terms using integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickertone.llm import lemp, ragged


@dataclass(frozen=True)
class QueryVectors:
    """Sparse query vectors in CSR layout: ``offsets`` index into ``terms`` and their integer ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector, inflated slightly to allow for rounding error."""
        return np.sqrt(ragged.row_sums(self.weights**2.0, self.offsets)) * (
            1 + lemp.SCORE_TOLERANCE
        )

    def entries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``queries`` and the index into ``terms`` for every term of the given queries."""
        return ragged.expand_ranges(
            self.offsets[queries], self.offsets[queries + 1] - self.offsets[queries]
        )


class NormBucket:
    """Inverted index over a batch of ``doc_id``, ``norm``, ``terms`` and ``impacts``, with a posting list per term."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch["doc_id"].to_numpy()
        self._norms = batch["norm"].to_numpy()
        cells = batch["terms"].flatten().to_numpy().astype(np.int64) * len(
            batch
        ) + ragged.list_parent_indices(batch["terms"])
        order = np.argsort(cells)
        self._cells = cells[order]
        self._impacts = batch["impacts"].flatten().to_numpy().astype(np.int64)[order]
        terms, self._documents = np.divmod(self._cells, len(batch))
        self._lists = ragged.run_offsets(terms)
        self._terms, self._peaks = terms[self._lists[:-1]], np.maximum.reduceat(
            self._impacts, self._lists[:-1]
        )

    def candidates(
        self, vectors: QueryVectors, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, document) pairs that could reach the query's threshold and rank in its top ``k``."""
        entry_queries, entries = vectors.entries(queries)
        matched, list_indices = ragged.find_sorted(self._terms, vectors.terms[entries])
        entry_queries = entry_queries[matched]
        weights = vectors.weights[entries[matched]]
        bound_order = np.lexsort((weights * self._peaks[list_indices], entry_queries))
        weights = weights[bound_order]
        list_indices = list_indices[bound_order]
        bounds = weights * self._peaks[list_indices]
        prefix_sums = ragged.lengths_to_offsets(bounds)
        is_focus = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(entry_queries, entry_queries)]
            >= thresholds[entry_queries]
        )

        focus_entries, postings = ragged.expand_ranges(
            self._lists[list_indices], np.diff(self._lists)[list_indices] * is_focus
        )
        pairs = entry_queries[focus_entries] * len(self.ids) + self._documents[postings]
        impacts = self._impacts[postings]
        focus_scores = np.zeros((len(queries), len(self.ids)), np.int64)
        np.add.at(focus_scores.ravel(), pairs, weights[focus_entries] * impacts)
        focus_norms_sq = np.bincount(pairs, impacts**2.0, focus_scores.size).reshape(
            focus_scores.shape
        )
        if len(self.ids) > k:
            # Focus scores are lower bounds, so the k-th highest in this bucket is also a valid threshold.
            thresholds = np.maximum(
                thresholds, np.partition(focus_scores, -k, axis=1)[:, -k]
            )

        query_rows, documents = np.nonzero(focus_scores)
        residual_term_bounds = np.bincount(
            entry_queries, bounds * ~is_focus, len(queries)
        )[query_rows]
        query_residual_sq = np.bincount(
            entry_queries, weights**2.0 * ~is_focus, len(queries)
        )[query_rows]
        doc_residual_sq = (
            self._norms[documents] ** 2 * (1 + lemp.SCORE_TOLERANCE)
            - focus_norms_sq[query_rows, documents]
        )
        max_residual = np.minimum(
            residual_term_bounds, np.sqrt(query_residual_sq * doc_residual_sq)
        )
        is_candidate = (focus_scores[query_rows, documents] + max_residual) * (
            1 + lemp.SCORE_TOLERANCE
        ) >= thresholds[query_rows]
        return queries[query_rows[is_candidate]], documents[is_candidate]

    def exact_scores(
        self, vectors: QueryVectors, queries: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Compute the integer inner product of each (query, document) pair."""
        scores = np.zeros(len(queries), np.int64)
        term_counts = np.diff(vectors.offsets)[queries]
        for chunk in np.array_split(
            np.arange(len(queries)), (term_counts.sum() >> 20) + 1
        ):
            pairs, entries = vectors.entries(queries[chunk])
            cells = vectors.terms[entries] * len(self.ids) + documents[chunk][pairs]
            matched, postings = ragged.find_sorted(self._cells, cells)
            np.add.at(
                scores,
                chunk[pairs[matched]],
                vectors.weights[entries[matched]] * self._impacts[postings],
            )
        return scores


def search(
    vectors: QueryVectors,
    min_scores: np.ndarray,
    k: int,
    partition: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Return the query, ``doc_id`` and score of each query's top ``k`` documents that meet its minimum score."""
    top_k = lemp.TopKAccumulator(min_scores, k)
    for batch in lemp.bucket_by_length(partition):
        active_queries = np.flatnonzero(
            vectors.norms * batch["norm"].to_numpy().max() >= top_k.thresholds
        )
        bucket = NormBucket(batch) if len(active_queries) else None
        for chunk in lemp.chunk_queries(active_queries):
            queries, documents = bucket.candidates(
                vectors, chunk, top_k.thresholds[chunk], k
            )
            top_k.offer(
                queries,
                bucket.ids[documents],
                bucket.exact_scores(vectors, queries, documents),
            )
    return top_k.rows()
