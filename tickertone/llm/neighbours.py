"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH.

Each hash rotates a unit vector with three rounds of random sign flips and fast Hadamard transforms, and
returns the signed axis nearest to the result. Each table buckets the vectors by concatenating a few such
hashes. A query also probes the buckets of its next nearest axes, and the resulting candidates are
ranked exactly (Andoni et al., *Practical and Optimal LSH for Angular Distance*, 2015).

The number of buckets scales with the number of vectors. The number of probes is tuned to reach the
target recall on a bounded sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged
from tickertone.llm.staging import Scratch, broadcast_if_small, keep, scratch_space
from tickertone.session import repartition_for_compute

_VECTORS_PER_BUCKET = 256
_MAX_PROBES = 64
_MIN_BITS = 6
# Limits the number of vectors and of queries in a task's matrix multiplication.
_TILE_ROWS = 2048
# Each hash table shuffles a copy of all vectors. A pass takes as many tables as fit this disk budget, and at least two.
_BYTES_PER_PASS = 256 << 20
_SLICE_VALUES = 1 << 16
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to zero-padded rows, each scaled by a power of two to keep squares in range without rounding."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(vectors.offsets)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """An LSH index of ``tables`` hash tables with ``2 ** bits`` buckets each.

    Vectors are padded to ``width``. A query reads ``probes`` buckets per table.
    """

    width: int
    tables: int
    bits: int
    probes: int
    seed: int

    def _nearness(self, matrix: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each rotated row's cosine with every signed axis, per hash. A table's last hash may use fewer axes."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = self.width.bit_length()
        for used_bits in range(0, self.bits, bits_per_hash):
            rotated = np.ascontiguousarray(matrix.T / _norms(matrix))
            for signs in rng.choice([-1.0, 1.0], (3, self.width, 1)):
                rotated = _hadamard_transform(rotated * signs)
            axes = rotated[: 1 << (min(bits_per_hash, self.bits - used_bits) - 1)].T
            yield np.hstack([axes, -axes])

    def buckets(self, matrix: np.ndarray, probes: int) -> np.ndarray:
        """Return the ``probes`` nearest bucket ids per row and table, nearest first. The first is the row's own.

        A bucket id is the table index followed by ``bits`` hash bits.
        """
        by_table = []
        for table in range(self.tables):
            bucket_ids = np.full((len(matrix), 1), table)
            scores = np.zeros((len(matrix), 1))
            for cosines in self._nearness(matrix, table):
                axes = _top_k_indices(cosines, probes)
                bucket_ids = (
                    bucket_ids[:, :, None] * cosines.shape[1] + axes[:, None, :]
                ).reshape(len(matrix), -1)
                scores = (
                    scores[:, :, None]
                    + np.take_along_axis(cosines, axes, 1)[:, None, :]
                ).reshape(bucket_ids.shape)
                top_k = _top_k_indices(scores, probes)
                bucket_ids = np.take_along_axis(bucket_ids, top_k, 1)
                scores = np.take_along_axis(scores, top_k, 1)
            by_table.append(bucket_ids)
        return np.stack(by_table, axis=1)


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` largest values, largest first and leftmost on ties."""
    if count == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :count]


def _find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> batches.Columns:
    """Find each query's ``k`` nearest vector ids, excluding its own id.

    Rounding in a matrix product depends on position, so it is used only to select candidates. Their
    cosines are then recomputed pairwise, so that identical vectors tie exactly in every task.
    """
    query_norms = _norms(queries)
    norms = _norms(vectors)
    approx_scores = (queries / query_norms[:, None]) @ (vectors / norms[:, None]).T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    cutoff = np.partition(approx_scores, -limit, axis=1)[:, [-limit]]
    rows, columns = np.nonzero(approx_scores > cutoff - 1e-12)
    products = [
        (
            queries[rows[start : start + _TILE_ROWS]]
            * vectors[columns[start : start + _TILE_ROWS]]
        ).sum(axis=1)
        for start in range(0, len(rows) + 1, _TILE_ROWS)
    ]
    scores = np.concatenate(products) / (query_norms[rows] * norms[columns])
    order = np.lexsort([ids[columns], -scores, rows])
    top_k = order[ragged.expand(np.bincount(rows))[1] < limit]
    return query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and return the top ``k`` per query, with their ``rank``."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _exact_neighbours(
    vectors: DataFrame, sample: pa.Table, width: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded query sample in one blockwise, brute-force pass over all vectors."""
    queries = (sample["vec_id"].to_numpy(), _matrix(sample["embedding"], width))
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for block in batches.blocks(partition, _SLICE_VALUES, of="embedding"):
            yield _find_top_k_matches(
                *queries_bc.value,
                block["vec_id"].to_numpy(),
                _matrix(block["embedding"], width),
                k,
            )

    matches = batches.map_partitions(vectors, search_partition, _MATCH_SCHEMA)
    # Filtering on rank lets Spark keep only each partition's top k per query before the shuffle.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _tune_probes(
    index: CrossPolytopeTables,
    vectors: DataFrame,
    sample: pa.Table,
    k: int,
    recall: float,
) -> CrossPolytopeTables:
    """Return the index with the fewest probes that reach ``recall`` on the sample, using coarser buckets if needed."""
    # Safe to broadcast: at most k rows per sampled query.
    ground_truth = F.broadcast(
        _exact_neighbours(vectors, sample, index.width, k).select("query_id", "vec_id")
    )
    pairs = (
        vectors.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("embedding").alias("found"))
        .toArrow()
    )
    if not len(pairs):
        return index
    queries = _matrix(sample["embedding"], index.width)
    neighbours = _matrix(pairs["found"], index.width)
    query_indices = pc.index_in(pairs["query_id"], sample["vec_id"]).to_numpy()
    while True:
        collisions = index.buckets(queries, _MAX_PROBES)[
            query_indices
        ] == index.buckets(neighbours, 1)
        meets_recall = (
            np.logical_or.accumulate(collisions.any(axis=1), axis=1).mean(axis=0)
            >= recall
        )
        if meets_recall.any():
            return replace(index, probes=int(meets_recall.argmax()) + 1)
        index = replace(index, bits=index.bits - 1)


def _assign_buckets(
    vectors: DataFrame, index: CrossPolytopeTables, probes: int, scratch: Scratch
) -> DataFrame:
    """Explode each vector into one row per ``bucket`` that it hashes to or probes."""

    def hash_embeddings(embeddings: pa.Array) -> batches.Columns:
        buckets = index.buckets(_matrix(embeddings, index.width), probes)
        return [pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets[0].size)]

    slice_size = max(1, _SLICE_VALUES // probes)
    hashed = batches.with_computed_columns(
        vectors, F.col("embedding"), hash_embeddings, "bucket array<long>", slice_size
    )
    return scratch.table(hashed, "buckets").withColumn("bucket", F.explode("bucket"))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    index: CrossPolytopeTables,
    k: int,
    scratch: Scratch,
) -> DataFrame:
    """Find each query's top matches in every bucket it probes, materialising results a few hash tables at a time.

    Skewed buckets are split into tiles: each side is salted by a hash of its id and embedding, and replicated for
    every salt value of the other side.
    """
    sides = {
        "query": _assign_buckets(queries, index, index.probes, scratch),
        "vector": _assign_buckets(vectors, index, 1, scratch),
    }
    salt_counts = [
        df.groupBy("bucket").agg(F.ceil(F.count("*") / _TILE_ROWS).alias(side))
        for side, df in sides.items()
    ]
    probed_buckets = broadcast_if_small(
        scratch.table(salt_counts[0].join(salt_counts[1], "bucket"), "tiles")
    )

    def group_by_tile(side: str, other_side: str, in_pass: Column) -> GroupedData:
        salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(side))
        df = (
            sides[side]
            .filter(in_pass)
            .join(probed_buckets, "bucket")
            .withColumn(side, salt)
        )
        df = df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        return repartition_for_compute(df, "bucket", *sides).groupBy("bucket", *sides)

    arrow_schema = batches.arrow_schema(_MATCH_SCHEMA)

    def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(vector_rows):
            return arrow_schema.empty_table()
        left, right = (
            (side["vec_id"].to_numpy(), _matrix(side["embedding"], index.width))
            for side in (query_rows, vector_rows)
        )
        return pa.table(
            batches.to_record_batch(_find_top_k_matches(*left, *right, k), arrow_schema)
        )

    tables_per_pass = max(
        2, _BYTES_PER_PASS // (8 * index.width * max(vectors.count(), 1))
    )

    def search_tables(first_table: int) -> DataFrame:
        in_pass = F.shiftright("bucket", index.bits).between(
            first_table, first_table + tables_per_pass - 1
        )
        tiles = group_by_tile("query", "vector", in_pass).cogroup(
            group_by_tile("vector", "query", in_pass)
        )
        return scratch.table(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), "matches")

    return reduce(
        DataFrame.union, map(search_tables, range(0, index.tables, tables_per_pass))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    vectors = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).distinct()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 8,
    recall: float = 0.97,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``, and a query never matches its own id. Every vector is
    indexed; at most ``sample_queries`` queries are used to tune the probes to ``recall``. Ties go to the smaller
    id. Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. An id that occurs with several vectors is ranked by its best score.
    Empty input returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"k must be positive and the recall must lie in (0, 1], got {k} and {recall}"
        )
    with scratch_space(vectors.sparkSession, "neighbours") as scratch:
        # Among duplicate embeddings, only the k + 1 smallest ids can appear in any query's top k.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        candidates = (
            _filter_valid_vectors(vectors)
            .withColumn("seniority", duplicate_rank)
            .filter(F.col("seniority") <= k + 1)
        )
        vectors = scratch.table(candidates.drop("seniority"), "vectors")
        queries = scratch.table(_filter_valid_vectors(queries), "queries")
        n_vectors, max_dim = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        max_dim = max(
            max_dim or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        width = 1 << (max(max_dim, 1 << (_MIN_BITS - 1)) - 1).bit_length()
        bits = max(_MIN_BITS, (n_vectors // _VECTORS_PER_BUCKET).bit_length())
        index = CrossPolytopeTables(width, tables, bits, _MAX_PROBES, seed)
        sample = (
            queries.orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(sample_queries)
            .toArrow()
        )
        if len(sample):
            index = _tune_probes(index, vectors, sample, k, recall)
        matches = scratch.table(
            _select_top_k(_search(vectors, queries, index, k, scratch), k), "found"
        )
        # Queries with fewer than k matches fall back to brute-force search, with all vectors in one bucket.
        complete_ids = matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        incomplete_queries = scratch.table(
            queries.join(complete_ids, "vec_id", "left_anti"), "starved"
        )
        if not incomplete_queries.isEmpty():
            fallback_matches = _search(
                vectors,
                incomplete_queries,
                replace(index, tables=1, bits=0, probes=1),
                k,
                scratch,
            )
            matches = _select_top_k(
                matches.drop("rank").unionByName(fallback_matches), k
            )
        return keep(matches, "neighbours")
