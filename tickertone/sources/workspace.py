"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickertone-"))
    return sc.getCheckpointDir()


def _unique_location(spark: SparkSession, purpose: str) -> str:
    return files.join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    location = _unique_location(spark, purpose)
    files.make_folder(spark, location, temporary=True)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty directory in shared storage and delete it when the context exits."""
    location = _unique_location(spark, purpose)
    cleanup = files.make_folder(spark, location, temporary=True)
    try:
        yield location
    finally:
        cleanup()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    location = files.join_path(create_scratch_folder(spark, purpose), "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
