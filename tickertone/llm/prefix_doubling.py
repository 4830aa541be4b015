"""Rank the cores of a sparse suffix array using distributed prefix doubling.

Each round sorts the suffixes by ``(rank, next_rank)``, where ``next_rank`` belongs to a later suffix. Equal pairs
share a new rank, which represents a prefix of twice as many phrases. A suffix skips later rounds once it is unique or
its prefix covers its whole core (Manber and Myers, 1993; Dementiev et al., *Better External Memory Suffix Array
Construction*, 2008). Phrases form the alphabet and are ordered by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged
from tickertone.llm.anchors import DOUBLINGS, Anchors, SamplingParams
from tickertone.llm.staging import Scratch, scratch_space

# ``hops`` bit-packs the offset to a suffix's successor for each round, next round in the lowest bits. 0 means none.
HOP_BITS = 63 // DOUBLINGS

# A rank encodes a position in sort order. From high bits to low: round number, partition id, row index.
_ROW_BITS = 36
_PARTITION_BITS = 24
_SUFFIX_SCHEMA = "text_id long, position int, hops long"


def _build_initial_suffixes(
    sampling: SamplingParams, block: pa.RecordBatch
) -> batches.Columns:
    """Return one suffix per anchor, with its packed hops and phrase fingerprint."""
    anchors = Anchors(block["text"], sampling)
    cores = anchors.cores(slice(None))
    indices = np.arange(len(anchors.row))
    phrase_counts = np.count_nonzero(cores < cores[-1], axis=0) + 1
    hops = np.zeros_like(indices)
    for level in range(DOUBLINGS):
        # Shorten the last step so that the two halves overlap instead of overrunning the core.
        step = np.clip(phrase_counts - 2**level, 0, 2**level)
        hops |= (cores[step, indices] - anchors.position) << HOP_BITS * level
    text_ids = block["text_id"].to_numpy()[anchors.row]
    return (
        text_ids,
        anchors.position - anchors.offsets[anchors.row],
        hops,
        anchors.phrase,
    )


def _rank_sorted(
    round_number: int, keys: Sequence[str], partition: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Rank each run of equal keys by the sort position of its first row, and drop suffixes known to be unique.

    A trailing row holds only the partition's ``edges``: the keys and rank of its first and last runs.
    """
    base_rank = (
        round_number << _PARTITION_BITS | TaskContext.get().partitionId()
    ) << _ROW_BITS
    first_run = last_run = None
    for batch in partition:
        columns = [batch[key].to_numpy() for key in keys]
        offsets = ragged.run_offsets(*columns)
        lengths = np.diff(offsets)
        ranks = base_rank + offsets[:-1]
        first_key, last_key = (
            [int(column[index]) for column in columns] for index in (0, -1)
        )
        if last_run and last_run[:-1] == first_key:
            ranks[0] = last_run[-1]
        first_run = first_run or [*first_key, int(ranks[0])]
        last_run = [*last_key, int(ranks[-1])]
        may_repeat = lengths > 1
        may_repeat[[0, -1]] = True
        candidates = batch.drop_columns(keys).filter(may_repeat.repeat(lengths))
        yield *candidates.columns, ranks[may_repeat].repeat(
            lengths[may_repeat]
        ), pa.nulls(len(candidates))
        base_rank += len(batch)
    if first_run:
        yield [None], [None], [None], [None], [[first_run, last_run]]


def _reconcile_boundary_ranks(boundaries: list[list[list[int]]]) -> Column:
    """Return a ``rank`` expression in which a run that spans partitions takes its rank from the earliest one."""
    rank_by_key, first_ranks = {}, {}
    for first_run, last_run in sorted(boundaries, key=lambda runs: runs[0][-1]):
        partition_id = (first_run[-1] >> _ROW_BITS) % (1 << _PARTITION_BITS)
        first_ranks[partition_id] = rank_by_key.setdefault(
            tuple(first_run[:-1]), first_run[-1]
        )
        rank_by_key.setdefault(tuple(last_run[:-1]), last_run[-1])
    rank_list = [
        first_ranks.get(partition_id, 0)
        for partition_id in range(max(first_ranks, default=0) + 1)
    ]
    rank = F.col("rank")
    rank_by_partition = F.from_json(F.lit(str(rank_list)), "array<long>")
    partition_id = (F.shiftright(rank, _ROW_BITS) % (1 << _PARTITION_BITS)).cast("int")
    return F.when(
        rank % (1 << _ROW_BITS) == 0, rank_by_partition[partition_id]
    ).otherwise(rank)


def _rerank(
    suffixes: DataFrame, keys: Sequence[str], round_number: int, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Sort suffixes by ``keys`` and replace duplicate keys with a ``rank``. Also return whether any hops remain.

    Range partitioning includes the position to avoid skew, spreading a very common string across many tasks.
    """
    sorted_df = suffixes.repartitionByRange(
        *keys, "text_id", "position"
    ).sortWithinPartitions(*keys)
    schema = f"{_SUFFIX_SCHEMA}, rank long, edges array<array<long>>"
    ranked = batches.map_partitions(
        sorted_df, partial(_rank_sorted, round_number, keys), schema
    )
    ranked, (boundaries, hops) = scratch.measured_table(
        ranked, "ranks", F.collect_list("edges"), F.max("hops")
    )
    return ranked.drop("edges").filter("rank IS NOT NULL").withColumn(
        "rank", _reconcile_boundary_ranks(boundaries)
    ), bool(hops)


def _join_next_rank(ranked: DataFrame) -> DataFrame:
    """Join each suffix that has hops remaining to its successor's rank, as ``next_rank``.

    If the successor was already dropped as unique, the suffix is also unique and the inner join drops it.
    """
    hops = F.col("hops")
    successors = ranked.select("text_id", "position", "rank").toDF(
        "text_id", "target", "next_rank"
    )
    return (
        ranked.filter(hops > 0)
        .withColumn("target", F.col("position") + (hops % (1 << HOP_BITS)).cast("int"))
        .join(successors.hint("merge"), ["text_id", "target"])
        .select(
            "text_id",
            "position",
            F.shiftright(hops, HOP_BITS).alias("hops"),
            "rank",
            "next_rank",
        )
    )


def rank_cores(
    texts: DataFrame, sampling: SamplingParams, scratch: Scratch
) -> DataFrame:
    """Return the ``text_id``, ``position`` and ``rank`` of each anchor whose core may be duplicated.

    Cores of the same length are equal if and only if they have the same ``rank``.
    """
    with scratch_space(texts.sparkSession, "anchors") as anchor_scratch:
        schema = f"{_SUFFIX_SCHEMA}, phrase long"
        suffixes = batches.map_texts(
            texts.select("text_id", "text"),
            partial(_build_initial_suffixes, sampling),
            schema,
        )
        ranked, has_hops = _rerank(
            anchor_scratch.table(suffixes, "anchors"), ["phrase"], 0, scratch
        )
    rounds = [ranked]
    while has_hops:
        ranked, has_hops = _rerank(
            _join_next_rank(ranked), ["rank", "next_rank"], len(rounds), scratch
        )
        rounds.append(ranked)
    return reduce(DataFrame.union, rounds).filter("hops = 0").drop("hops")
