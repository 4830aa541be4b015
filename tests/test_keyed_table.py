import re
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, count_scanned_rows, session_settings
from tickertone.sources import files
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.schemas import BAR_KEY, DATE, DOUBLE, LONG, TEXT, schema
from tickertone.sources.tables import create_local_dataframe

SCHEMA = schema(symbol=TEXT, number=LONG, version=LONG)
CLOSES_SCHEMA = schema(symbol=TEXT, trade_date=DATE, close_price=DOUBLE)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["symbol", "number"], compact_after=3, buckets=1
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_upsert_updates_deletes_and_reinserts_rows(table, rows):
    assert table.read().isEmpty()
    table.upsert(rows(("A", 1, 1), ("A", 2, 1), ("A", 3, 1)))
    snapshot_df = table.read()
    table.upsert(
        rows(("A", 1, None), ("A", 2, 0), ("A", 3, 0)),
        delete_when=F.col("version") == 0,
    )
    table.upsert(rows(("A", 3, 3)))
    assert_same_rows(table.read(), [("A", 1, None), ("A", 3, 3)])
    assert_same_rows(snapshot_df, [("A", 1, 1), ("A", 2, 1), ("A", 3, 1)])


def test_upsert_newer_keeps_latest_version_per_key(table, rows):
    table.upsert_newer(rows(("A", 1, 5), ("A", 1, 4), ("A", 2, None)), ["version"])
    table.upsert_newer(rows(("A", 1, 3), ("A", 2, 1), ("A", 3, None)), ["version"])
    assert_same_rows(table.read(), [("A", 1, 5), ("A", 2, 1), ("A", 3, None)])


def test_replace_groups_writes_only_changed_rows(spark, table, rows, tmp_path):
    table.upsert(rows(("A", 1, None), ("A", 2, 1), ("A", 3, None), ("B", 1, 1)))
    replacement_df = rows(("A", 1, None), ("A", 2, 2), ("A", 4, None))
    table.replace_groups(replacement_df.select("symbol"), replacement_df)
    assert_same_rows(
        table.read(), [("A", 1, None), ("A", 2, 2), ("A", 4, None), ("B", 1, 1)]
    )
    (second_write_dir,) = tmp_path.glob("write=0000000002-*")
    assert_same_rows(
        spark.read.parquet(str(second_write_dir)).select("number"), [(2,), (3,), (4,)]
    )


def test_failed_write_is_not_committed_and_can_be_retried(table, rows):
    table.upsert(rows(("A", 1, 1)))
    updates_df = rows(("A", 1, 2), ("A", 2, 2))
    with pytest.raises(PySparkException):
        table.upsert(
            updates_df.repartition(2).withColumn(
                "version", F.raise_error("stopped").cast(LONG)
            ),
            "update",
        )
    assert_same_rows(table.read(), [("A", 1, 1)])
    table.upsert(updates_df, "update")
    assert_same_rows(table.read(), updates_df)


def test_batch_replay_is_idempotent_after_compaction(table, rows):
    batch_id = "2024-01-02T03:04:05+00:00 a/b"
    table.upsert(rows(("A", 1, 1)), batch_id)
    for version in (2, 3, 4):
        table.upsert(rows(("A", 1, version), ("B", version, 0)))
    table.upsert(rows(("A", 1, 1)), batch_id)
    assert len(table.unused_folders()) == 4
    assert not any(
        folder in path
        for folder in table.unused_folders()
        for path in table.read().inputFiles()
    )
    assert_same_rows(table.read(), [("A", 1, 4), ("B", 2, 0), ("B", 3, 0), ("B", 4, 0)])


@pytest.fixture
def history(spark, tmp_path):
    """Create a table of close prices for 20 symbols across two years, stored in eight partitions."""
    closes = [(f"S{i}", date, 1.0) for i in range(20) for date in (day(1), day(400))]
    table = KeyedTable(
        spark, str(tmp_path), CLOSES_SCHEMA, BAR_KEY, compact_after=2, buckets=4
    )
    table.upsert(create_local_dataframe(spark, closes, CLOSES_SCHEMA))
    return table


def test_single_key_merge_prunes_to_one_partition(spark, history):
    correction_df = create_local_dataframe(
        spark, [("S7", day(400), 2.0)], CLOSES_SCHEMA
    )
    newer_df = history.newer_than_stored(correction_df, ["close_price"])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = newer_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PartitionFilters: \[[^]]*partition#\d+ = ", plan)
        and "LessThanOrEqual(symbol,S7)" in plan
    )
    assert (len(newer_df.inputFiles()), len(history.read().inputFiles())) == (1, 8)
    assert len(history.read(within=correction_df.select("symbol")).inputFiles()) == 2
    assert_same_rows(newer_df, correction_df)


def test_empty_batches_create_no_files(spark, history, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    for _ in range(3):
        history.upsert(create_local_dataframe(spark, [], CLOSES_SCHEMA))
    assert set(tmp_path.rglob("*")) == paths_before


def test_compaction_rewrites_only_modified_partitions(spark, history, tmp_path):
    files_before = set(history.read().inputFiles())
    for close in (2.0, 3.0):
        history.upsert(
            create_local_dataframe(spark, [("S7", day(400), close)], CLOSES_SCHEMA)
        )
    reopened_table = KeyedTable.open(spark, str(tmp_path))
    files_after = set(reopened_table.read().inputFiles())
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    symbol_df = reopened_table.read(
        within=create_local_dataframe(spark, [("S7",)], schema(symbol=TEXT))
    )
    assert_same_rows(symbol_df, [("S7", day(1), 1.0), ("S7", day(400), 3.0)])


def test_write_is_committed_iff_its_state_is_published(table, rows, tmp_path):
    table.upsert(rows(("A", 1, 1)))
    with mock.patch.object(
        files, "publish_text", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        table.upsert(rows(("A", 1, 2)), "stopped")
    table.upsert(rows(("A", 2, 1)), "finished")
    files.write_text(table.spark, str(tmp_path / "_states" / "latest"), "")
    assert table.has_batch("finished") and not table.has_batch("stopped")
    assert_same_rows(table.read(), [("A", 1, 1), ("A", 2, 1)])


def test_large_bucket_is_written_and_compacted_by_multiple_tasks(spark, table):
    large_df = (
        spark.range(0, 60_000, 1, 6)
        .select(F.lit("A"), "id", F.xxhash64("id"))
        .toDF(*SCHEMA.names)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.upsert(large_df)
        initial_files = set(table.read().inputFiles())
        table.compact()
    compacted_files = set(table.read().inputFiles())
    assert (
        len(initial_files) > 2
        and len(compacted_files) > 2
        and not initial_files & compacted_files
    )
    assert_same_rows(table.read(), large_df)


def test_sparse_key_lookup_skips_rows_between_key_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema(id=LONG), ["id"], buckets=1)
    table.upsert(spark.range(0, 1_000_000, 1, 1))
    keys_df = create_local_dataframe(
        spark, [(3,), *((key,) for key in range(999_900, 1_000_100))], table.schema
    )
    matched_df = table.read(within=keys_df)
    assert len(matched_df.collect()) == 101 and count_scanned_rows(matched_df) < 50_000


def test_changes_since_returns_only_written_keys_across_compaction(table, rows):
    table.upsert(rows(("A", 1, 1), ("A", 2, 1), ("A", 3, 1)))
    version = table.version()
    assert all(df.isEmpty() for df in table.changes_since(version))
    table.upsert(rows(("A", 1, 2), ("B", 1, 2)))
    table.upsert(rows(("A", 2, 0)), delete_when=F.col("version") == 0)
    table.upsert(rows(("A", 1, 3)))
    before_df, after_df = table.changes_since(version)
    assert table.unused_folders()
    assert_same_rows(before_df, [("A", 1, 1), ("A", 2, 1)])
    assert_same_rows(after_df, [("A", 1, 3), ("B", 1, 2)])
