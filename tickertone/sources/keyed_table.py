"""Merge-on-read upserts on plain Parquet, with cost proportional to the affected partitions.

Rows are partitioned by a hash bucket of the first key and, if a key is a date, by period. Each write
appends a directory of changed rows, then commits a small state file listing the active directories of
every partition. Reads return the latest row per key. As a result, upserts write only changes, interrupted
writes are never visible, and data files are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import operator
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.operators.versions import changed_rows, latest_per_key, with_previous
from tickertone.sources import files
from tickertone.sources.schemas import BOOLEAN, DATE, LONG, TEXT, schema
from tickertone.sources.tables import create_local_dataframe

INITIAL_BATCH = "initial"

_STATES, _BATCHES = "_states", "_batches"
# Split the requested ids into this many ranges, so a few old ids do not force a scan of everything in between.
_ID_RANGES = 64


def _state(spark: SparkSession, location: str, version: int) -> dict | None:
    return json.loads(
        files.read_text(spark, files.join_path(location, _STATES, f"{version}.json"))
        or "null"
    )


def _read_latest_state(spark: SparkSession, location: str) -> dict | None:
    """Find the latest state without a listing by reading forward from the pointer, which may be stale after a crash."""
    version = int(
        files.read_text(spark, files.join_path(location, _STATES, "latest")) or 1
    )
    state = None
    while next_state := _state(spark, location, version):
        state, version = next_state, version + 1
    return state


def _key_range_filter(keys: DataFrame, name: str, min_id: int, max_id: int) -> Column:
    """Build a range predicate that covers every id in ``keys`` and lets Parquet skip pages outside the ranges."""
    width = (max_id - min_id) // _ID_RANGES + 1
    ranges = (
        keys.groupBy(F.call_function("div", F.col(name), F.lit(width)))
        .agg(F.min(name), F.max(name))
        .collect()
    )
    return reduce(
        operator.or_, (F.col(name).between(low, high) for _, low, high in ranges)
    )


class KeyedTable:
    """A Parquet table with one row per non-null key. The first key should be evenly distributed to avoid skew.

    Writes that pass a ``batch`` id are idempotent: a committed batch is skipped on retry.
    A partition with more than ``compact_after`` directories is compacted into one.
    ``buckets`` (by default, one per four cluster cores) and ``period_months`` are fixed by the first write.
    They control partition size and never affect results. The number of tasks that write a large partition
    scales with its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
        buckets: int | None = None,
        period_months: int = 12,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema(**{field.name: field.dataType for field in columns})
        self.keys = list(keys)
        self.compact_after = compact_after
        self._date_key = next(
            (key for key in keys if self.schema[key].dataType == DATE), None
        )
        self._unwritten_state = {
            "columns": self.schema.jsonValue(),
            "keys": self.keys,
            "buckets": buckets or max(2, spark.sparkContext.defaultParallelism // 4),
            "period_months": period_months,
            "number": 0,
            "partitions": {},
        }

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> KeyedTable:
        """Open an existing table using its stored schema and keys."""
        state = _read_latest_state(spark, location)
        if not state:
            raise FileNotFoundError(f"{location} holds no keyed table")
        return cls(
            spark, location, StructType.fromJson(state["columns"]), state["keys"]
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch id has been committed."""
        write_id = files.read_text(self.spark, self._batch_file(batch))
        state = write_id and _state(
            self.spark, self.location, int(write_id.partition("-")[0])
        )
        return bool(state) and state["write"] == write_id

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``within`` restricts the read to matching rows. Its columns must be a subset of the keys that includes
        the first key. Partitions that cannot match are pruned. Stored rows are not shuffled as long as
        ``within`` and the recent changes are below Spark's broadcast threshold.
        """
        return self._rows_within(self._current_state(), within)

    def version(self) -> int:
        """Return the table version, which is the number of committed writes."""
        return self._current_state()["number"]

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for all keys written since the given :meth:`version`.

        Downstream tables can apply the difference incrementally, without reading any other rows.
        """
        if not version:
            return self._rows_within(self._unwritten_state), self.read()
        old_state, *new_states = (
            _state(self.spark, self.location, v)
            for v in range(version, self.version() + 1)
        )
        write_ids = [
            state["write"] for state in new_states if not state.get("is_compaction")
        ]
        paths = [
            self._folder(write_id, name)
            for write_id in write_ids
            for name in self._partitions_of(write_id)
        ]
        if not paths:
            return (self._rows_within(self._unwritten_state),) * 2
        changes_df = self._scan(paths)
        latest_df = (
            latest_per_key(changes_df, self.keys, ["write"])
            if len(write_ids) > 1
            else changes_df
        )
        return self._rows_within(
            old_state, changes_df.select(self.keys)
        ), self._without_deleted(latest_df)

    def upsert(
        self, df: DataFrame, batch: str = "", delete_when: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_when`` delete their key."""
        if batch and self.has_batch(batch):
            return
        partitions = self._write(df, batch, delete_when)["partitions"]
        self.compact(
            [
                partition
                for partition, write_ids in partitions.items()
                if len(write_ids) > self.compact_after
            ]
        )

    def insert_absent(self, df: DataFrame, batch: str = "") -> None:
        """Insert only the rows whose key is not already in the table."""
        if not (batch and self.has_batch(batch)):
            self.upsert(
                df.join(self.read(within=df.select(self.keys)), self.keys, "left_anti"),
                batch,
            )

    def newer_than_stored(
        self, df: DataFrame, version_cols: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key by ``version_cols``, if newer than any stored row. Nulls sort as oldest."""
        columns = [name for name in self.schema.names if name in df.columns]
        latest_df = latest_per_key(df.select(columns), self.keys, version_cols)
        joined_df = with_previous(
            latest_df,
            self.read(within=latest_df.select(self.keys)),
            self.keys,
            version_cols,
        )
        stored_version = F.col("previous")
        return joined_df.filter(
            stored_version.isNull() | (F.struct(*version_cols) > stored_version)
        ).select(columns)

    def upsert_newer(
        self, df: DataFrame, version_cols: Sequence[str], batch: str = ""
    ) -> None:
        """Upsert only rows newer than the stored version, so the result does not depend on arrival order."""
        if not (batch and self.has_batch(batch)):
            self.upsert(self.newer_than_stored(df, version_cols), batch)

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching ``groups_df`` (e.g. a set of symbols) with ``df``, writing only the changes."""
        changes_df = changed_rows(
            self.read(within=groups_df), df.select(self.schema.names), self.keys
        )
        self.upsert(changes_df, delete_when=F.col("is_removed"))

    def compact(self, partitions: Sequence[str] | None = None) -> None:
        """Rewrite the current rows of each given partition (all by default) into a new base directory."""
        if partitions is None:
            partitions = list(self._current_state()["partitions"])
        if partitions:
            self._write(
                self._current_rows(self._current_state(), partitions),
                replaced=partitions,
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories, which a retention policy may delete while no write is in progress."""
        partitions = self._current_state()["partitions"]
        write_ids = [
            name.removeprefix("write=")
            for name in files.list_names(self.spark, self.location)
            if "=" in name
        ]
        return [
            self._folder(write_id, partition)
            for write_id in write_ids
            for partition in self._partitions_of(write_id)
            if write_id not in partitions.get(partition, ())
        ]

    def _current_state(self) -> dict:
        return _read_latest_state(self.spark, self.location) or self._unwritten_state

    def _batch_file(self, batch: str) -> str:
        return files.join_path(
            self.location, _BATCHES, hashlib.sha256(batch.encode()).hexdigest()
        )

    def _folder(self, write_id: str, *partition: str) -> str:
        return files.join_path(
            self.location,
            f"write={write_id}",
            *[f"partition={name}" for name in partition],
        )

    def _partitions_of(self, write_id: str) -> list[str]:
        names = files.list_names(self.spark, self._folder(write_id))
        return [
            name.removeprefix("partition=")
            for name in names
            if not files.is_hidden(name)
        ]

    def _partition_name(self, state: dict, columns: Sequence[str]) -> Column:
        """Build the partition value: the hash bucket, plus the period number if ``columns`` includes the date key."""
        bucket = F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(state["buckets"])
        )
        if self._date_key not in columns:
            return bucket.cast("string")
        month_index = F.year(self._date_key) * 12 + F.month(self._date_key) - 1
        return F.concat_ws("_", bucket, F.floor(month_index / state["period_months"]))

    def _touched_by(self, keys: DataFrame, state: dict) -> tuple[list[str], Column]:
        """Return the partitions that may contain ``keys`` and a range predicate on the first key for data skipping."""
        first_key = F.col(self.keys[0])
        partition_col = self._partition_name(state, keys.columns)
        names, min_key, max_key = keys.agg(
            F.collect_set(partition_col), F.min(first_key), F.max(first_key)
        ).first()
        requested = set(names)
        partitions = [
            name
            for name in state["partitions"]
            if name in requested or name.partition("_")[0] in requested
        ]
        key_type = self.schema[self.keys[0]].dataType
        if key_type == LONG and partitions:
            return partitions, _key_range_filter(keys, self.keys[0], min_key, max_key)
        return partitions, (
            first_key.between(F.lit(min_key), F.lit(max_key))
            if key_type == TEXT
            else F.lit(True)
        )

    def _rows_within(self, state: dict, within: DataFrame | None = None) -> DataFrame:
        if within is None or not state["partitions"]:
            return self._current_rows(state, state["partitions"])
        return self._current_rows(state, *self._touched_by(within, state), within)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        storage_schema = schema(
            self.schema, _deleted=BOOLEAN, write=TEXT, partition=TEXT
        )
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_deleted")).select(self.schema.names)

    def _current_rows(
        self,
        state: dict,
        partitions: Iterable[str],
        key_filter: Column | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        active = {
            name: [
                self._folder(write_id, name) for write_id in state["partitions"][name]
            ]
            for name in partitions
        }
        if not active:
            return create_local_dataframe(self.spark, [], self.schema)

        def scan_filtered(paths: list[str]) -> DataFrame:
            df = self._scan(paths)
            if within is None:
                return df
            return df.filter(F.col("partition").isin(*active) & key_filter).join(
                within, within.columns, "left_semi"
            )

        df = scan_filtered([paths[0] for paths in active.values()])
        if change_paths := [path for paths in active.values() for path in paths[1:]]:
            changes_df = scan_filtered(change_paths)
            needs_dedup = any(len(paths) > 2 for paths in active.values())
            latest_df = (
                latest_per_key(changes_df, self.keys, ["write"])
                if needs_dedup
                else changes_df
            )
            df = df.join(
                changes_df.select(self.keys), self.keys, "left_anti"
            ).unionByName(latest_df)
        return self._without_deleted(df)

    def _write(
        self,
        df: DataFrame,
        batch: str = "",
        delete_when: Column | None = None,
        replaced: Sequence[str] = (),
    ) -> dict:
        """Commit a new directory, superseding earlier ones in the ``replaced`` partitions, and return the new state."""
        state = self._current_state()
        version = state["number"] + 1
        write_id = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        partition = self._partition_name(state, self.keys).alias("partition")
        out_df = df.select(
            *self.schema.names, is_deleted.alias("_deleted"), partition
        ).hint("rebalance", "partition")
        remove_folder = files.make_folder(self.spark, self._folder(write_id))
        out_df.sortWithinPartitions("partition", *self.keys).write.parquet(
            self._folder(write_id), "append", "partition"
        )
        written_partitions = self._partitions_of(write_id)
        if not written_partitions:
            remove_folder()
            if version > 1 and not batch and not replaced:
                return state
        partitions = {
            name: state["partitions"][name]
            for name in state["partitions"].keys() - replaced
        }
        partitions |= {
            name: [*partitions.get(name, ()), write_id] for name in written_partitions
        }
        state = state | {
            "number": version,
            "write": write_id,
            "partitions": partitions,
            "is_compaction": bool(replaced),
        }
        if batch:
            files.write_text(self.spark, self._batch_file(batch), write_id)
        files.publish_text(
            self.spark,
            files.join_path(self.location, _STATES, f"{version}.json"),
            json.dumps(state),
        )
        files.write_text(
            self.spark, files.join_path(self.location, _STATES, "latest"), str(version)
        )
        return state
