"""Key-sharded lookup tables for compact structures that grow with the corpus, such as sketches and filters.

Each shard has a bounded size. If their total size is within the broadcast limit, all shards are broadcast.
Otherwise, only the values of hot keys are broadcast, and each text block shuffles its remaining
distinct keys to the shards through :mod:`~tickertone.llm.routing`. Both strategies return the same results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged, routing
from tickertone.llm.routing import Route
from tickertone.llm.staging import (
    MAX_BROADCAST_BYTES,
    Scratch,
    broadcasting,
    keep,
    scratch_space,
)

BLOCK_BYTES = 3 << 19

# Hot keys are those requested by the most sampled blocks. The selection does not affect results.
_SAMPLED_BLOCKS = 6
_MAX_HOT_KEYS = 1 << 17

Probe = Callable[[batches.Arrays, np.ndarray], np.ndarray]


class LookupRequest(Protocol):
    """A text block's lookup ``keys`` for each table, with a callback that turns their values into output rows."""

    keys: Sequence[np.ndarray]

    def finish(self, values: Sequence[np.ndarray]) -> batches.Columns:
        """Build the block's output rows, given one value per key."""


RequestBuilder = Callable[[pa.RecordBatch], LookupRequest]


@dataclass(frozen=True)
class ShardedTable:
    """A sharded lookup table stored as materialized payloads (``parcels``) of named arrays.

    ``probe`` maps keys to non-negative integers for one payload. A shard sums these over any number of payloads.
    """

    parcels: DataFrame
    shards: int
    probe: Probe


def build_shards(
    messages: DataFrame,
    route: Route,
    build_fn: Callable[[routing.Records], batches.Arrays],
) -> DataFrame:
    """Build one payload per shard that receives messages by applying ``build_fn`` to its reduced records."""

    def build_shard(
        shard: int, shard_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[batches.Columns]:
        yield routing.make_payload_row(
            shard, batches.dump_arrays(build_fn(route.reduced(shard_batches)))
        )

    return routing.shuffle_to_targets(
        route.relayed(messages), route.targets, build_shard
    )


def count_into_shards(
    texts: DataFrame,
    num_shards: int,
    key_fn: Callable[[pa.RecordBatch], np.ndarray],
    build_fn: Callable[[routing.Records], batches.Arrays],
    partitioner: Callable[[np.ndarray, int], np.ndarray] = routing.shard_of,
) -> DataFrame:
    """Count keys across all ``text`` blocks, apply ``build_fn`` to each shard's counts and materialize the result."""
    route = Route(num_shards, reducers=[np.add], target_of=partitioner)

    def emit_counts(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for block in batches.blocks(partition, BLOCK_BYTES):
            yield route.messages(np.unique(key_fn(block), return_counts=True))

    messages = batches.map_partitions(texts, emit_counts, routing.MESSAGE_SCHEMA)
    return keep(build_shards(messages, route, build_fn), "shards", large_rows=True)


def _probe_parts(
    probe: Probe, parts: Iterable[batches.Arrays], keys: np.ndarray
) -> np.ndarray:
    return sum(
        (probe(part, keys).astype(np.int64, copy=False) for part in parts),
        np.zeros(len(keys), np.int64),
    )


def _union_with_table_index(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's index as a ``table`` column."""
    return reduce(
        DataFrame.union,
        [df.withColumn("table", F.lit(index)) for index, df in enumerate(dfs)],
    )


def _look_up_by_broadcast(
    tables: Sequence[ShardedTable],
    parts: Broadcast,
    texts: DataFrame,
    build_request: RequestBuilder,
    schema: str,
) -> DataFrame:
    table_specs = [(table.shards, table.probe) for table in tables]

    def look_up_keys(table: int, requested_keys: np.ndarray) -> np.ndarray:
        (num_shards, probe), (keys, inverse) = table_specs[
            table
        ], ragged.unique_with_inverse(requested_keys)
        values = np.zeros(len(keys), np.int64)
        for shard, run in routing.iter_runs(routing.shard_of(keys, num_shards)):
            values[run] = _probe_parts(probe, parts.value[table, shard], keys[run])
        return values[inverse]

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for request in map(build_request, batches.blocks(partition, BLOCK_BYTES)):
            yield request.finish(
                [look_up_keys(table, keys) for table, keys in enumerate(request.keys)]
            )

    return batches.map_partitions(texts, process_partition, schema)


def _serialize_blocks(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block_index, block in enumerate(batches.blocks(partition, BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield routing.make_payload_row(block_index, sink.getvalue().to_pybytes())


def _materialize_blocks(texts: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return block payloads with unique IDs and their ``source`` partition, plus an upper bound on the IDs.

    Materializing fixes block boundaries and IDs, so a retried task issues the same lookup requests.
    """
    payloads = batches.map_partitions(
        texts, _serialize_blocks, routing.MESSAGE_SCHEMA
    ).withColumn("source", F.spark_partition_id())
    bounds = [F.coalesce(F.max(name) + 1, F.lit(1)) for name in ("source", "target")]
    blocks, (num_sources, blocks_per_source) = scratch.measured_table(
        payloads, "blocks", *bounds, large_rows=True
    )
    block_id = F.col("target") * num_sources + F.col("source")
    return blocks.withColumn("target", block_id), num_sources * blocks_per_source


def _load_request(build_request: RequestBuilder, payload: bytes) -> LookupRequest:
    return build_request(
        pa.ipc.open_stream(
            payload, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
    )


def _iter_payloads(partition: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in partition:
        yield from zip(
            batch["target"].to_pylist(), batch["body"].to_pylist(), strict=True
        )


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[ragged.run_offsets(sorted_keys)[:-1]]


def _sample_hot_keys(
    blocks: DataFrame, build_request: RequestBuilder, num_tables: int
) -> list[np.ndarray]:
    """Return up to ``_MAX_HOT_KEYS`` sorted keys per table that are requested by multiple sampled blocks."""

    def select_hot_keys(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        requested_keys = [
            list(map(_unique_keys, _load_request(build_request, payload).keys))
            for _, payload in _iter_payloads(partition)
        ]
        for table, keys_per_block in enumerate(zip(*requested_keys, strict=True)):
            keys, block_counts = np.unique(
                np.concatenate(keys_per_block), return_counts=True
            )
            hot_keys = keys[
                np.argsort(-block_counts)[
                    : min(np.count_nonzero(block_counts > 1), _MAX_HOT_KEYS)
                ]
            ]
            yield [table], [np.sort(hot_keys).tobytes()]

    # The source predicate is implied by the target predicate, but lets the scan skip all other sources.
    sample = blocks.filter(
        (F.col("source") < _SAMPLED_BLOCKS) & (F.col("target") < _SAMPLED_BLOCKS)
    ).repartition(1)
    hot_keys = dict(
        batches.map_partitions(
            sample, select_hot_keys, "table int, keys binary"
        ).collect()
    )
    return [
        np.frombuffer(hot_keys.get(table, b""), np.uint64)
        for table in range(num_tables)
    ]


def _prefetch_keys(
    table: ShardedTable, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a bounded number of sorted keys in a single scan of the shards and return ``(keys, values)``."""
    num_shards = table.shards
    probe = table.probe
    values = np.zeros(len(keys), np.int64)

    def probe_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for shard, payload in _iter_payloads(partition):
            key_indices = np.flatnonzero(routing.shard_of(keys, num_shards) == shard)
            yield key_indices, _probe_parts(
                probe, [batches.load_arrays(payload)], keys[key_indices]
            )

    results = batches.map_partitions(
        table.parcels, probe_partition, "place long, answer long"
    ).toArrow()
    np.add.at(values, results["place"].to_numpy(), results["answer"].to_numpy())
    return keys, values


def _build_responses(
    table_index: int,
    table: ShardedTable,
    blocks: DataFrame,
    build_request: RequestBuilder,
    hot_cache: Broadcast,
    response_route: Route,
) -> DataFrame:
    """Build one table's response messages. Each return address encodes a block ID and the key's index in its request."""
    request_route = Route(table.shards)
    probe = table.probe

    def emit_requests(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for block_id, payload in _iter_payloads(partition):
            keys = _unique_keys(_load_request(build_request, payload).keys[table_index])
            keys = np.delete(
                keys, ragged.find_sorted(keys, hot_cache.value[table_index][0])[1]
            )
            yield request_route.messages(
                [keys, np.arange(len(keys)) + (block_id << 32)]
            )

    def handle_requests(
        shard: int, shard_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[batches.Columns]:
        payloads, requests = routing.split_payloads(shard_batches)
        parts = list(map(batches.load_arrays, payloads))
        for keys, addresses in request_route.chunks(requests):
            yield response_route.messages([addresses, _probe_parts(probe, parts, keys)])

    requests = request_route.relayed(
        batches.map_partitions(blocks, emit_requests, routing.MESSAGE_SCHEMA)
    )
    return response_route.relayed(
        routing.shuffle_to_targets(
            requests.union(table.parcels), table.shards, handle_requests
        )
    )


def _look_up_by_shuffle(
    responses: DataFrame,
    blocks: DataFrame,
    build_request: RequestBuilder,
    hot_cache: Broadcast,
    response_route: Route,
    schema: str,
) -> DataFrame:
    def resolve_keys(
        table: int, requested_keys: np.ndarray, messages: list[pa.RecordBatch]
    ) -> np.ndarray:
        (hot_keys, hot_values), (keys, inverse) = hot_cache.value[
            table
        ], ragged.unique_with_inverse(requested_keys)
        cache_indices, hit_indices = ragged.find_sorted(keys, hot_keys)
        values = np.zeros(len(keys), np.int64)
        miss_indices = np.delete(np.arange(len(keys)), hit_indices)
        values[hit_indices] = hot_values[cache_indices]
        for addresses, fetched_values in response_route.chunks(
            batch.filter(pc.equal(batch["table"], table)) for batch in messages
        ):
            values[miss_indices[addresses.astype(np.uint32)]] = fetched_values
        return values[inverse]

    def process_block(
        block_id: int, block_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[batches.Columns]:
        (payload,), stream = routing.split_payloads(block_batches)
        request = _load_request(build_request, payload)
        messages = list(stream)
        yield request.finish(
            [
                resolve_keys(table, keys, messages)
                for table, keys in enumerate(request.keys)
            ]
        )

    return routing.shuffle_to_targets(
        responses.unionByName(blocks, allowMissingColumns=True),
        response_route.targets,
        process_block,
        schema,
    )


def look_up(
    tables: Sequence[ShardedTable],
    texts: DataFrame,
    build_request: RequestBuilder,
    schema: str,
    materialize: Callable[[DataFrame], DataFrame],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run each ``text`` block's lookups against ``tables`` and pass the output rows to ``materialize``."""
    spark = texts.sparkSession
    payloads = _union_with_table_index(table.parcels for table in tables)
    if (payloads.agg(F.sum("size")).first()[0] or 0) <= max_broadcast_bytes:
        parts = defaultdict(list)
        for row in payloads.toArrow().to_pylist():
            parts[row["table"], row["target"]].append(batches.load_arrays(row["body"]))
        with broadcasting(spark, parts) as broadcast_parts:
            return materialize(
                _look_up_by_broadcast(
                    tables, broadcast_parts, texts, build_request, schema
                )
            )
    with scratch_space(spark, "lookups") as scratch:
        blocks, block_id_bound = _materialize_blocks(texts, scratch)
        response_route = Route(block_id_bound, target_of=routing.upper_half)
        with broadcasting(
            spark,
            list(
                map(
                    _prefetch_keys,
                    tables,
                    _sample_hot_keys(blocks, build_request, len(tables)),
                )
            ),
        ) as hot_cache:
            # Query the tables sequentially so that each shuffle is cleaned up before the next starts.
            responses = _union_with_table_index(
                scratch.table(
                    _build_responses(
                        table_index,
                        table,
                        blocks,
                        build_request,
                        hot_cache,
                        response_route,
                    ),
                    "replies",
                    large_rows=True,
                )
                for table_index, table in enumerate(tables)
            )
            return materialize(
                _look_up_by_shuffle(
                    responses, blocks, build_request, hot_cache, response_route, schema
                )
            )
