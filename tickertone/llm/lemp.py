"""What the exact inner-product searches share (Teflioudi, Gemulla and Mykytiuk, *LEMP*, 2015).

Queries are broadcast in blocks of bounded size, and the searched vectors stay where they are. Each task goes
through its own from the longest to the shortest, in buckets of similar length, and keeps every query's best
rows so far. The worst of those is the threshold by which later buckets and their rows are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import ragged
from tickertone.llm.staging import Scratch

# Bounds are computed in floating point. Widening them by this share makes sure that rounding prunes nothing.
SLACK = 1e-9

_FIRST_BUCKET_ROWS = 256
_MAX_BUCKET_ROWS = 2048
_FINALIST_GROUPS = 256


def query_blocks(
    queries: DataFrame, weight: Column, block_weight: int, scratch: Scratch
) -> Iterator[pa.Table]:
    """The queries, each with a ``query`` number, hashed into blocks whose weights add up to about ``block_weight``.

    Only one block is on the driver at a time. Without queries there is one empty block.
    """
    numbered = queries.withColumn("query", F.monotonically_increasing_id())
    numbered, (total,) = scratch.measured_table(numbered, "queries", F.sum(weight))
    blocks = math.ceil((total or 1) / block_weight)
    for block in range(blocks):
        yield numbered.filter(
            F.pmod(F.xxhash64("query"), F.lit(blocks)) == block
        ).toArrow()


def length_buckets(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that come in the order of their length, in buckets. The first are small, to set thresholds early."""
    size = _FIRST_BUCKET_ROWS
    for batch in partition:
        while len(batch):
            yield batch[:size]
            batch = batch[size:]
            size = min(2 * size, _MAX_BUCKET_ROWS)


def in_parts(numbers: np.ndarray, size: int = 512) -> Iterator[np.ndarray]:
    """Query numbers in parts for which a matrix of queries by bucket rows stays small."""
    return (numbers[start : start + size] for start in range(0, len(numbers), size))


class Leaders:
    """The ``k`` best rows so far for each query: by falling score, then by rising id.

    A row has to reach its query's entry in ``thresholds``, which start at the given floors and only rise.
    """

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.thresholds = floors.astype(np.int64)
        self._k = k
        self._scores, self._ids = np.zeros((2, len(floors), k), np.int64)
        self._filled = np.zeros(len(floors), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Let some rows compete, each for one query."""
        reach = scores >= self.thresholds[queries]
        touched = np.flatnonzero(np.bincount(queries[reach]))
        queries, ids, scores = np.hstack(
            [self._of(touched), np.stack([queries, ids, scores])[:, reach]]
        )
        order = np.lexsort((ids, ~scores, queries))
        contenders = np.diff(ragged.run_offsets(queries[order]))
        places = ragged.expand(contenders)[1]
        order = order[places < self._k]
        places = places[places < self._k]
        self._ids[queries[order], places], self._scores[queries[order], places] = (
            ids[order],
            scores[order],
        )
        self._filled[touched] = np.minimum(contenders, self._k)
        full = touched[contenders >= self._k]
        self.thresholds[full] = np.maximum(
            self.thresholds[full], self._scores[full, -1]
        )

    def _of(self, queries: np.ndarray) -> np.ndarray:
        owners, places = ragged.expand(self._filled[queries])
        return np.stack(
            [
                queries[owners],
                self._ids[queries[owners], places],
                self._scores[queries[owners], places],
            ]
        )

    def rows(self) -> np.ndarray:
        """The query, id and score of all leading rows."""
        return self._of(np.arange(len(self._filled)))


def best_rows(
    found: DataFrame, query: Sequence[str], row_id: str, score: str, k: int
) -> DataFrame:
    """The ``k`` best of the rows that all tasks found for each query, with their ``rank``.

    Finalists are chosen in groups first, so that no task gathers a query's rows from all the others.
    """

    def first_of(rows: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group).orderBy(F.desc(score), row_id)
        )
        return rows.withColumn("rank", rank).filter(F.col("rank") <= k)

    grouped = found.withColumn(
        "heat", F.pmod(F.xxhash64(row_id), F.lit(_FINALIST_GROUPS))
    )
    return first_of(first_of(grouped, *query, "heat").drop("heat", "rank"), *query)
