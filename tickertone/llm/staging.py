"""Staging tables on the cluster's shared storage, and join strategy selection based on their measured size.

Materializing a table truncates its lineage and survives executor loss, so a failure recomputes only one step.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickertone.sources import files
from tickertone.sources.workspace import create_scratch_folder, temporary_folder

MAX_BROADCAST_BYTES = 32 << 20

_WRITE_CONF = {
    # Shuffle files are never reused once a table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers process much smaller slices, so larger Arrow batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_HASH_ENTRY_BYTES = 48
_MAX_BITMAP_WORDS = 1 << 21
# Spark reads thousands of rows per batch but never crosses a row group, so small row groups cap the batch size.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}

_settings_lock = threading.Lock()
_session_write_state: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def _update_writer_count(spark: SparkSession, change: int) -> None:
    with _settings_lock:
        num_writers, original_conf = _session_write_state.pop(spark, (0, None))
        original_conf = original_conf or {
            key: spark.conf.get(key) for key in _WRITE_CONF
        }
        if num_writers := num_writers + change:
            _session_write_state[spark] = num_writers, original_conf
        for key, value in (_WRITE_CONF if num_writers else original_conf).items():
            spark.conf.set(key, value)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply session config for a one-off write, restoring the original values after the last concurrent write."""
    _update_writer_count(spark, 1)
    try:
        yield
    finally:
        _update_writer_count(spark, -1)


def _materialize(rows: DataFrame, path: str, large_rows: bool) -> DataFrame:
    spark = rows.sparkSession
    with writing(spark):
        rows.write.options(**(_SMALL_ROW_GROUPS if large_rows else {})).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Temporary staging tables for a single operator call."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._numbers = itertools.count()

    def table(self, rows: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. Set ``large_rows`` if a single row can reach megabytes."""
        return _materialize(
            rows,
            files.join_path(self._folder, f"{next(self._numbers)}-{name}"),
            large_rows,
        )

    def measured_table(
        self, rows: DataFrame, name: str, *metrics: Column, large_rows: bool = False
    ) -> tuple[DataFrame, list]:
        """Like :meth:`table`, but also return aggregate ``metrics``, observed during the write to avoid an extra job."""
        observation = Observation()
        named_metrics = {
            f"measure_{index}": metric for index, metric in enumerate(metrics)
        }
        observed = rows.observe(
            observation,
            *[metric.alias(alias) for alias, metric in named_metrics.items()],
        )
        table = self.table(observed, name, large_rows)
        values = observation.get
        return table, [values[alias] for alias in named_metrics]


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a scratch space whose tables are deleted on exit. Use :func:`keep` for results that must outlive it."""
    with temporary_folder(spark, purpose) as folder:
        yield Scratch(folder)


def keep(rows: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Materialize ``rows`` as a table that persists until the application ends."""
    return _materialize(
        rows,
        files.join_path(create_scratch_folder(rows.sparkSession, purpose), "rows"),
        large_rows,
    )


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_memory_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_memory_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return F.coalesce(data_bytes, F.lit(0)) + 8


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most ``MAX_BROADCAST_BYTES``.

    Larger tables get a sort-merge join hint, which lets adaptive query execution split skewed keys across tasks.
    """
    row_bytes = _estimate_memory_bytes(F.struct("*"), table.schema) + _HASH_ENTRY_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return table.hint("broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge")


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy it on exit. Dependent DataFrames must be materialized by then."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def key_bitmap(table: DataFrame, column: str) -> Iterator[Broadcast]:
    """Broadcast a bitmap of a materialized table's hashed, non-negative keys to prefilter rows before a join.

    The size is capped at ``_MAX_BITMAP_WORDS`` words. A denser bitmap has more false positives but no false negatives.
    """
    key = F.col(column)
    num_words = min(table.count() // 4 + 1, _MAX_BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (key % 64).cast("int")
    )
    word_indices, bits = (
        table.groupBy(F.shiftright(key, 6) % num_words)
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(num_words, np.uint64)
    bitmap[word_indices.to_numpy()] = bits.to_numpy().view(np.uint64)
    with broadcasting(table.sparkSession, bitmap) as broadcast_bitmap:
        yield broadcast_bitmap


def might_contain(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Test keys for membership in a :func:`key_bitmap`. May return false positives, but never false negatives."""
    return bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63) & 1 > 0
