"""Shuffle large volumes of small integer records by packing many into each row.

Spark's per-row overhead far exceeds a record's few bytes, so each sender sorts its records by key
and packs those for the same target into one *message*. With one message per sender and target, the row count would
grow quadratically with the data. Each sender therefore addresses at most ``MAX_FAN_OUT`` target ranges,
and relays merge the messages for a range and repartition them. Row and shuffle block counts then grow
linearly with the data, at the cost of one extra shuffle for every thousandfold increase in targets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged

MAX_FAN_OUT = 1024
# A message holds ``size`` records. A payload row has null ``planes`` and a body of ``size`` opaque bytes.
MESSAGE_SCHEMA = "target long, size long, planes long, rising int, body binary"

# One uint64 array per field. The first field is the key.
Records = Sequence[np.ndarray]

_TARGETS_PER_TASK = 16
_RECORDS_PER_CHUNK = 1 << 20


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each hashed key. Shards cover equal-width, ascending key ranges."""
    return (keys >> 32) * shards >> 32


def upper_half(keys: np.ndarray, targets: int) -> np.ndarray:
    """Return the target encoded in the upper 32 bits of each key."""
    return keys >> 32


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal integers."""
    return (
        (int(values[start]), slice(start, stop))
        for start, stop in pairwise(ragged.run_offsets(values).tolist())
    )


def make_payload_row(target: int, content: bytes) -> batches.Columns:
    """Build a ``MESSAGE_SCHEMA`` payload row, which is delivered to its target before any messages."""
    return [target], [len(content)], [None], [None], [content]


def _pack(records: Records, offsets: np.ndarray) -> batches.Columns:
    """Serialise each slice of records as its first record followed by the byte planes of every field.

    Non-decreasing fields are delta-encoded, and all-zero planes are omitted.
    """
    starts = offsets[:-1]
    plane_mask = 0
    delta_mask = 0
    headers = np.column_stack([field[starts] for field in records]).view(np.uint8)
    segments = [
        ragged.to_binary_array(
            headers.ravel(), np.arange(len(offsets)) * headers.shape[1]
        )
    ]
    for field_index, field in enumerate(records):
        deltas = np.empty_like(field)
        np.subtract(field[1:], field[:-1], out=deltas[1:])
        deltas[starts] = 0
        if deltas.max(initial=0) < field.max(initial=0):
            field, delta_mask = deltas, delta_mask | 1 << field_index
        for byte in np.flatnonzero(
            np.bitwise_or.reduce(field, keepdims=True).view(np.uint8)
        ).tolist():
            plane_mask |= 1 << 8 * field_index + byte
            segments.append(
                ragged.to_binary_array(field.view(np.uint8)[byte::8], offsets)
            )
    body = pc.binary_join_element_wise(*segments, pa.scalar(b"", pa.large_binary()))
    return (
        np.diff(offsets),
        np.full(len(starts), plane_mask),
        np.full(len(starts), delta_mask),
        body,
    )


def _unpack(messages: pa.RecordBatch, n_fields: int) -> Records:
    sizes = messages["size"].to_numpy()
    delta_mask = messages["rising"].to_numpy()
    offsets = ragged.lengths_to_offsets(sizes)
    has_plane = (
        messages["planes"].to_numpy() >> np.arange(8 * n_fields)[:, None] & 1 > 0
    )
    lengths = np.column_stack(
        [np.full(len(sizes), 8 * n_fields), (has_plane * sizes).T]
    )
    segments = ragged.to_binary_array(
        ragged.flatten_bytes(messages["body"])[0],
        ragged.lengths_to_offsets(lengths.ravel()),
    )

    def gather_segment(index: int) -> np.ndarray:
        return ragged.flatten_bytes(
            segments.take(np.arange(index, len(segments), lengths.shape[1]))
        )[0]

    records = [np.zeros(offsets[-1], np.uint64) for _ in range(n_fields)]
    for plane in np.flatnonzero(has_plane.any(axis=1)):
        record_mask = (
            slice(None) if has_plane[plane].all() else has_plane[plane].repeat(sizes)
        )
        records[plane // 8].view(np.uint8)[plane % 8 :: 8][record_mask] = (
            gather_segment(plane + 1)
        )
    for i, first_values in enumerate(
        gather_segment(0).view(np.uint64).reshape(-1, n_fields).T
    ):
        if (is_delta := delta_mask >> i & 1 > 0).any():
            decoded = np.cumsum(records[i])
            decoded += (first_values - decoded[offsets[:-1]]).repeat(sizes)
            records[i] = (
                decoded
                if is_delta.all()
                else np.where(is_delta.repeat(sizes), decoded, records[i])
            )
    return records


def _concat_records(parts: Sequence[Records]) -> Records:
    return (
        parts[0]
        if len(parts) == 1
        else list(map(np.concatenate, zip(*parts, strict=True)))
    )


class Route:
    """Routes records with ``fields`` fields to ``targets`` targets, which ``target_of`` assigns in key order.

    If ``reducers`` is given (one NumPy ufunc per non-key field), records with equal keys are combined at every hop.
    """

    def __init__(
        self,
        targets: int,
        fields: int = 2,
        reducers: Sequence[np.ufunc] = (),
        target_of: Callable[[np.ndarray, int], np.ndarray] = shard_of,
    ) -> None:
        self.targets = targets
        self._fields = fields
        self._reducers = reducers
        self._target_of = target_of
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= targets)
        self._fan_out = math.ceil(targets ** (1 / hops))
        self._range_widths = [
            self._fan_out**remaining_hops for remaining_hops in reversed(range(hops))
        ]

    def _ordered(self, records: Records) -> Records:
        keys, *values = records
        if (keys[1:] < keys[:-1]).any():
            keys, order = ragged.sort_with_indices(keys)
            values = [field.take(order) for field in values]
        if not self._reducers:
            return [keys, *values]
        duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        group_starts = ragged.run_offsets(keys)[:-1]
        group_ids = duplicates - np.arange(1, len(duplicates) + 1)
        merged = [field.take(group_starts) for field in (keys, *values)]
        for reducer, aggregates, field in zip(
            self._reducers, merged[1:], values, strict=True
        ):
            reducer.at(aggregates, group_ids, field.take(duplicates))
        return merged

    def messages(self, fields: Sequence[np.ndarray], hop: int = 0) -> batches.Columns:
        """Pack records into at most ``MAX_FAN_OUT`` rows of ``MESSAGE_SCHEMA``.

        The choice of relay depends only on the sender's partition id, so routing is deterministic across task retries.
        """
        records = [field.astype(np.uint64, copy=False) for field in fields]
        width = self._range_widths[hop]
        range_ids = (
            None
            if self._reducers
            else self._target_of(records[0], self.targets) // width
        )
        # Responses are already grouped by requester, so the sort can often be skipped.
        if (
            range_ids is None
            or np.count_nonzero(range_ids[1:] != range_ids[:-1]) >= self._fan_out
        ):
            records = self._ordered(records)
            range_ids = self._target_of(records[0], self.targets) // width
        offsets = ragged.run_offsets(range_ids)
        return range_ids[
            offsets[:-1]
        ] * width + TaskContext.get().partitionId() % width, *_pack(records, offsets)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Shuffle the output of :meth:`messages` through all relays, so each message holds one target's records."""
        for hop in range(1, len(self._range_widths)):
            messages = shuffle_to_targets(
                messages, self.targets, partial(self._pass_on, hop)
            )
        return messages

    def _pass_on(
        self, hop: int, relay: int, message_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[batches.Columns]:
        return (self.messages(records, hop) for records in self.chunks(message_batches))

    def chunks(self, message_batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        """Unpack message batches and yield their records in chunks of bounded size."""
        pending = []
        for messages in message_batches:
            pending.append(_unpack(messages, self._fields))
            if sum(len(records[0]) for records in pending) >= _RECORDS_PER_CHUNK:
                chunk, pending = _concat_records(pending), []
                yield chunk
        if pending:
            yield _concat_records(pending)

    def reduced(self, message_batches: Iterable[pa.RecordBatch]) -> Records:
        """Reduce to one record per key, sorted by key. Memory scales with distinct keys rather than total records."""
        merged = []
        for chunk in self.chunks(message_batches):
            merged = [self._ordered(_concat_records([*merged, chunk]))]
        return merged[0]


def shuffle_to_targets(
    df: DataFrame,
    targets: int,
    handler: Callable[[int, Iterator[pa.RecordBatch]], Iterable[batches.Columns]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle by target and call ``handler`` with each target and its ``MESSAGE_SCHEMA`` batches, payload rows first.

    Targets are similar in size, so they are assigned to tasks round-robin. The task count scales with the target count.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        targets, max(shuffle_partitions, math.ceil(targets / _TARGETS_PER_TASK))
    )

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        slices = (
            (target, batch[run])
            for batch in partition
            for target, run in iter_runs(batch["target"].to_numpy())
        )
        for target, group in groupby(slices, itemgetter(0)):
            yield from handler(target, map(itemgetter(1), group))

    partitioned_df = df.repartitionById(
        n_tasks, (F.col("target") % n_tasks).cast("int")
    )
    return batches.map_partitions(
        partitioned_df.sortWithinPartitions("target", "planes"),
        process_partition,
        schema,
    )


def split_payloads(
    message_batches: Iterator[pa.RecordBatch],
) -> tuple[list[bytes], Iterator[pa.RecordBatch]]:
    """Split a target's batches into its leading payloads and an iterator over the remaining messages."""
    payloads = []
    for batch in message_batches:
        n_payloads = batch["planes"].null_count
        payloads += batch["body"][:n_payloads].to_pylist()
        if n_payloads < len(batch):
            return payloads, chain([batch[n_payloads:]], message_batches)
    return payloads, message_batches
