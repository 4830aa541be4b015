"""Mine (anchor, positive, hard negative) triples for contrastive learning.

Positives are the highest-scoring rows with the anchor's label. A hard negative has a different label and scores
within a band below a positive: high enough to be informative, but not so high that it is likely mislabelled.
Both come from an exact search over fixed-point vectors in :mod:`~tickertone.llm.coordinate_buckets`. Anchors
are broadcast in blocks, so vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, coordinate_buckets, lemp
from tickertone.llm.coordinate_buckets import AnchorVectors, Probes, to_matrix
from tickertone.llm.staging import Scratch, broadcasting, keep, scratch_space

# Approximate memory budget for one block of anchors plus a task's top-k results for them.
ANCHOR_BLOCK_BYTES = 32 << 20

_LONG = np.iinfo(np.int64)
# The inner product of two vectors with norms below this limit fits in 64 bits.
_MAX_NORM = 3e9


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: up to ``positives`` per anchor and up to ``negatives`` per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score. Components
    are multiplied by ``scale`` and floored, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(f"Counts and the scale must be positive, got {self}")
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError(f"The band must lie within 0..100 percent, got {self}")

    def band(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum integer score allowed for each positive's negatives."""
        quotient, remainder = np.divmod(positive_scores, 100)
        return (
            quotient * self.lowest_percent - (-remainder * self.lowest_percent // 100),
            quotient * self.highest_percent + remainder * self.highest_percent // 100,
        )


def _to_fixed_point(df: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings to an integer ``vector``, add its L2 norm as ``length``, and drop invalid rows."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        df.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("string").alias("label"),
            F.transform("embedding", quantize).alias("vector"),
        )
        .withColumn("length", norm)
        # The norm check also drops null components (the norm is null) and NaN (Spark orders it above every number).
        .filter(
            F.col("vec_id").isNotNull()
            & F.col("label").isNotNull()
            & (F.col("length") < _MAX_NORM)
        )
        .withColumn("vector", F.col("vector").cast("array<long>"))
    )


def _top_k_per_probe(
    vectors: DataFrame, anchors: AnchorVectors, probes: Probes, scratch: Scratch
) -> DataFrame:
    """Materialize the top-k rows per ``probe``, with their ``rank``, ``vec_id`` and ``score``."""
    with broadcasting(vectors.sparkSession, (anchors, probes)) as broadcast_queries:

        def search_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[batches.Columns]:
            yield coordinate_buckets.search(*broadcast_queries.value, partition)

        candidates = batches.map_partitions(
            vectors, search_partition, "probe long, vec_id long, score long"
        )
        return scratch.table(
            lemp.select_top_k(candidates, ["probe"], "vec_id", "score", probes.k),
            "best",
        )


def _mine_block(
    vectors: DataFrame, block: pa.Table, config: MiningConfig, scratch: Scratch
) -> DataFrame:
    ids, labels, components = (
        block[name].combine_chunks() for name in ("vec_id", "label", "vector")
    )
    anchors = AnchorVectors(ids.to_numpy(), labels, to_matrix(components))
    all_indices = np.arange(len(block))
    full_score_range = np.full_like(all_indices, _LONG.min), np.full_like(
        all_indices, _LONG.max
    )
    positives = _top_k_per_probe(
        vectors,
        anchors,
        Probes(all_indices, *full_score_range, True, config.positives),
        scratch,
    )
    anchor_indices, positive_ids, scores = (
        column.to_numpy()
        for column in positives.drop("rank").toArrow().sort_by("probe")
    )
    negatives = _top_k_per_probe(
        vectors,
        anchors,
        Probes(anchor_indices, *config.band(scores), False, config.negatives),
        scratch,
    )
    positive_pairs = pa.table(
        [
            np.arange(len(anchor_indices)),
            anchors.ids[anchor_indices],
            positive_ids,
            scores,
        ],
        ["probe", "anchor_id", "positive_id", "positive_score"],
    )
    return (
        negatives.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        .join(
            F.broadcast(vectors.sparkSession.createDataFrame(positive_pairs)), "probe"
        )
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def mine_hard_negatives(
    corpus: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, negative) triples from two DataFrames with ``vec_id``, ``embedding`` and ``label``.

    Output columns are ``anchor_id``, ``positive_id``, the negative's ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ranking is by descending score, then ascending id. The score band is inclusive at both ends,
    and a positive that scores below 0 has no negatives. Empty input produces no rows.

    A row is skipped if its id, label or vector is null, if a component is null or not finite, or if its norm is so
    large that scores could overflow 64 bits. Vectors with fewer dimensions are zero-padded, so memory use depends on
    the largest anchor dimension. Duplicate rows count separately, but rows with the anchor's own id are excluded
    from its positives and negatives.
    """
    spark, results = corpus.sparkSession, []
    with scratch_space(spark, "negatives") as scratch:
        vectors = scratch.table(
            _to_fixed_point(corpus, config.scale).sortWithinPartitions(
                F.desc("length")
            ),
            "vectors",
        )
        anchor_bytes = 8 * F.size("vector") + 16 * config.positives * config.negatives
        for block in lemp.iter_query_blocks(
            _to_fixed_point(anchors, config.scale),
            anchor_bytes,
            ANCHOR_BLOCK_BYTES,
            scratch,
        ):
            results.append(
                keep(_mine_block(vectors, block, config, scratch), "triples")
            )
    return reduce(DataFrame.union, results)
