from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertone.llm import batches, hashing, ragged, routing, staging

MESSAGE_TYPES = {
    "target": "int64",
    "size": "int64",
    "planes": "int64",
    "rising": "int32",
    "body": "binary",
}
VALUES = st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(VALUES, VALUES, VALUES), min_size=1), min_size=1),
    st.integers(1, 5),
)
def test_pack_unpack_round_trip_with_multiple_senders(senders, records_per_message):
    packed = []
    for records in senders:
        offsets = np.array([*range(0, len(records), records_per_message), len(records)])
        columns = routing._pack(np.array(sorted(records), np.uint64).T.copy(), offsets)
        packed.append(
            batches.to_record_batch([offsets[:-1], *columns], pa.schema(MESSAGE_TYPES))
        )
    unpacked = np.stack(routing._unpack(pa.concat_batches(packed), 3))
    assert list(map(tuple, unpacked.T.tolist())) == [
        record for records in senders for record in sorted(records)
    ]


@settings(deadline=None)
@given(st.lists(VALUES))
def test_unique_with_inverse_distinguishes_keys_differing_only_in_low_bits(values):
    keys, inverse = ragged.unique_with_inverse(np.array(values, np.uint64))
    assert keys.tolist() == sorted(set(values)) and keys[inverse].tolist() == values


def create_messages_df(spark, route, num_senders):
    """Create messages in which each sender has keys for nearly every target, plus one key shared by all senders."""

    def generate_messages(partition):
        for sender in (
            sender_id for batch in partition for sender_id in batch["id"].to_pylist()
        ):
            keys = hashing.mix(np.append(np.arange(5 * route.targets) + 7 * sender, -1))
            yield route.messages([keys, np.ones_like(keys)])

    return batches.map_partitions(
        spark.range(0, num_senders, 1, 4), generate_messages, routing.MESSAGE_SCHEMA
    )


@pytest.mark.parametrize("targets", [1, 4, 5, 50])
def test_records_are_routed_to_target_for_any_relay_count(spark, monkeypatch, targets):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 4)
    route = routing.Route(targets, reducers=[np.add])

    def reduce_messages(target, messages):
        keys, counts = route.reduced(messages)
        yield routing.shard_of(keys, targets) == target, keys, counts

    result_df = routing.shuffle_to_targets(
        route.relayed(create_messages_df(spark, route, 9)),
        targets,
        reduce_messages,
        "fits boolean, key long, n long",
    )
    expected = Counter(
        i + 7 * sender for sender in range(9) for i in range(5 * targets)
    ) + Counter({-1: 9})
    hashed_key_counts = zip(
        hashing.mix(np.array(list(expected))).view(np.int64).tolist(),
        expected.values(),
        strict=True,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (True, *pair) for pair in hashed_key_counts
    )


def test_row_count_scales_with_senders_and_partition_count_with_targets(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 16)
    for size in (64, 256):
        route = routing.Route(size)
        messages_df = create_messages_df(spark, route, size)
        assert messages_df.count() <= 16 * size
        partition_counts = (
            route.relayed(messages_df).groupBy(F.spark_partition_id()).count().collect()
        )
        assert sum(row["count"] for row in partition_counts) <= 16 * size
        assert (
            routing.shuffle_to_targets(
                messages_df, size, lambda target, messages: []
            ).rdd.getNumPartitions()
            == size // 16
        )


def test_concurrent_writes_restore_session_config(spark):
    def get_current_conf():
        return {key: spark.conf.get(key) for key in staging._WRITE_CONF}

    original_conf = get_current_conf()
    first_write = staging.writing(spark)
    second_write = staging.writing(spark)
    first_write.__enter__()
    second_write.__enter__()
    first_write.__exit__(None, None, None)
    assert get_current_conf() == staging._WRITE_CONF
    second_write.__exit__(None, None, None)
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda num_rows: staging.keep(spark.range(num_rows), "test").count(),
                range(4),
            )
        ) == [0, 1, 2, 3]
    assert get_current_conf() == original_conf
