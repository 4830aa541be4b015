"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split. Chunks are hashed into shards of bounded
size, and each shard is packed independently by best-fit decreasing: a chunk goes to the open sequence that
it fills most tightly, or opens a new one with the lowest cost per expected token. Finally, every
sequence is downsized to the cheapest length that holds its contents (Crainic et al., *Efficient
lower bounds and heuristics for the variable cost and size bin packing problem*, 2011).

Tokens are stored in their chunk's row, so they are shuffled once and never joined back by id.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged, training_tokens
from tickertone.llm.prefix_encoder import ID_TYPE
from tickertone.llm.staging import broadcast_if_small, keep

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
TOKENS_PER_SHARD = 1 << 21

_TOKENS_PER_TASK = 3 * TOKENS_PER_SHARD
_CHUNK_COLUMNS = ["doc_id", "row_key", "token_start", "n_tokens"]


def training_cost(length: int) -> float:
    """Return the cost of one sequence, in tokens: its length plus a quadratic attention term and a fixed overhead."""
    return length + length**2 / 49_152 + 64


def _pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack chunk sizes, which must be in descending order.

    Return each chunk's sequence index, that sequence's final capacity, and the chunk's offset within it.
    """
    sequences, offsets, used_tokens = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens, total_free_space = sum(sizes), 0

    def choose_capacity(size: int) -> int:
        overflow_tokens = max(0, remaining_tokens - total_free_space)

        def unit_cost(capacity: int) -> float:
            return costs[capacity] / (
                min(capacity, size + overflow_tokens)
                if capacity - size >= sizes[-1]
                else size
            )

        return min((capacity for capacity in costs if capacity >= size), key=unit_cost)

    for size in sizes:
        remaining_tokens -= size
        best_fit_index = bisect.bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit_index)
            total_free_space -= free_space
        else:
            free_space, sequence = choose_capacity(size), len(used_tokens)
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += size
        if free_space - size >= sizes[-1]:
            bisect.insort(open_sequences, (free_space - size, sequence))
            total_free_space += free_space - size
    final_capacities = [
        min((capacity for capacity in costs if capacity >= used), key=costs.get)
        for used in used_tokens
    ]
    return sequences, [final_capacities[sequence] for sequence in sequences], offsets


def _build_sequences(
    chunks: pa.Table, costs: Mapping[int, float], pad_id: int
) -> batches.Columns:
    """Pack a shard's chunks and return each sequence's capacity, token count, chunk metadata and padded tokens."""
    tiebreakers = [(name, "ascending") for name in _CHUNK_COLUMNS[:-1]]
    (chunks,) = (
        chunks.sort_by([("n_tokens", "descending"), *tiebreakers])
        .combine_chunks()
        .to_batches()
    )
    sequences, capacities, offsets = map(
        np.array, _pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    order = np.argsort(sequences, kind="stable")
    chunks = chunks.take(order)
    boundaries = ragged.run_offsets(sequences[order])
    capacities = capacities[order[boundaries[:-1]]]
    n_tokens = ragged.row_sums(chunks["n_tokens"].to_numpy(), boundaries)
    is_token = np.tile([True, False], len(n_tokens)).repeat(
        np.column_stack([n_tokens, capacities - n_tokens]).ravel()
    )
    tokens = np.full(len(is_token), pad_id, np.int32)
    tokens[is_token] = ragged.flatten_bytes(chunks["token_bytes"])[0].view(ID_TYPE)
    metadata = (
        chunks.select(_CHUNK_COLUMNS)
        .append_column("sequence_offset", pa.array(offsets[order]))
        .to_struct_array()
    )
    list_columns = (boundaries, metadata), (
        ragged.lengths_to_offsets(capacities),
        tokens,
    )
    return (
        capacities,
        n_tokens,
        *(pa.LargeListArray.from_arrays(*column) for column in list_columns),
    )


def _materialize_chunks(docs: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks of at most ``max_length`` tokens and materialise them.

    Materialising keeps ``row_key`` stable and avoids re-encoding when a task is rerun.
    """
    tokens = F.col("token_bytes")
    start = F.col("token_start")
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = (F.length(tokens) / bytes_per_token).cast("int")
    chunks = (
        docs.select(F.col("doc_id").alias("doc_id"), tokens)
        .filter(n_tokens > 0)
        .withColumn("row_key", F.monotonically_increasing_id())
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length))),
        )
        .withColumn(
            "token_bytes",
            F.substr(
                tokens, start * bytes_per_token + 1, F.lit(max_length * bytes_per_token)
            ),
        )
    )
    return keep(chunks.withColumn("n_tokens", n_tokens), "pieces", large_rows=True)


def _repartition_round_robin(
    chunks: DataFrame, n_shards: int, total_tokens: int
) -> DataFrame:
    """Assign shards to partitions round-robin. Shards are evenly sized, so hash partitioning would introduce skew."""
    n_tasks = max(
        math.ceil(total_tokens / _TOKENS_PER_TASK),
        chunks.sparkSession.sparkContext.defaultParallelism,
    )
    return chunks.repartitionById(min(n_shards, n_tasks), "shard")


def pack_token_bytes(
    docs: DataFrame,
    pad_id: int,
    capacities: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Pack all tokens of documents given as ``doc_id`` and ``token_bytes`` (little-endian 32-bit token ids).

    Each output row has a ``sequence_id`` and ``token_ids`` of length ``capacity``: ``n_tokens`` document tokens,
    padded with ``pad_id``. Each entry in ``pieces`` describes a chunk at ``sequence_offset`` that holds ``n_tokens``
    of a document, starting at ``token_start``. Its ``doc_id`` and ``row_key`` identify the document: the key
    distinguishes rows with duplicate ids, including null, and is 0 for all other rows.

    Documents with null or empty tokens are skipped, and empty input returns no rows.
    Very long documents are split before the shuffle, so they do not cause skew. Chunks of equal size are ordered by
    id. With unique ids, the result is independent of row order and cluster size.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(f"Sequence lengths must be positive, got {capacities}")
    costs = {capacity: cost(capacity) for capacity in sorted(capacities)}
    chunks = _materialize_chunks(docs, max(costs))
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    total_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 1
    n_shards = math.ceil(total_tokens / tokens_per_shard)
    duplicate_ids = keep(
        chunks.filter("token_start = 0").groupBy(id_hash).count().filter("count > 1"),
        "repeated-ids",
    )
    chunks = (
        chunks.select("*", id_hash)
        .join(broadcast_if_small(duplicate_ids), "id_hash", "left")
        .withColumn(
            "row_key", F.when(F.col("count") > 1, F.col("row_key")).otherwise(0)
        )
        .select(
            *_CHUNK_COLUMNS,
            "token_bytes",
            F.pmod(F.xxhash64(*_CHUNK_COLUMNS), F.lit(n_shards))
            .cast("int")
            .alias("shard"),
        )
    )
    chunk_fields = f"doc_id: {chunks.schema['doc_id'].dataType.simpleString()}, row_key: long, token_start: int, n_tokens: int"
    schema = (
        f"sequence_id long, capacity int, n_tokens int, pieces array<struct<{chunk_fields}, sequence_offset: int>>, "
        "token_ids array<int>"
    )
    arrow_schema = batches.arrow_schema(schema)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        columns = _build_sequences(shard, costs, pad_id)
        return pa.table(
            batches.to_record_batch(
                [np.arange(len(columns[0])) * n_shards + key[0].as_py(), *columns],
                arrow_schema,
            )
        )

    batches.ship_package(docs.sparkSession)
    return (
        _repartition_round_robin(chunks, n_shards, total_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_sequences(
    docs: DataFrame,
    pad_id: int,
    capacities: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Run :func:`pack_token_bytes` on ``token_ids`` arrays, e.g. from ``bpe.encode``. Null tokens become ``pad_id``."""

    def serialize_tokens(token_ids: pa.Array) -> batches.Columns:
        data = (
            token_ids.flatten()
            .fill_null(pad_id)
            .to_numpy()
            .astype(ID_TYPE)
            .view(np.uint8)
        )
        return [
            ragged.to_binary_array(
                data,
                ragged.lengths_to_offsets(token_ids.value_lengths().fill_null(0))
                * ID_TYPE.itemsize,
            )
        ]

    serialized = batches.with_computed_columns(
        docs, F.col("token_ids"), serialize_tokens, "token_bytes binary"
    )
    return pack_token_bytes(serialized, pad_id, capacities, cost, tokens_per_shard)


def pack_texts(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacities: Sequence[int] = SEQUENCE_LENGTHS,
) -> DataFrame:
    """Encode each full ``text`` with :mod:`~tickertone.llm.training_tokens` and pack it, padding with the end token."""
    encoded, end_token_id = training_tokens.with_token_bytes(
        docs.select("doc_id", "text"), vocabulary
    )
    return pack_token_bytes(encoded, end_token_id, capacities)
