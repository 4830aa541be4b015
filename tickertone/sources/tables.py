"""Batch and streaming table I/O, with columns resolved by name against a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.sources import csv_tables, files
from tickertone.sources.schemas import LANDED_TABLES


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def conform_to_schema(
    rows: DataFrame, schema: StructType, source: str = "the table"
) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing)}"
        )
    casts = {
        field.name: field.dataType
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    if not casts and list(actual_types) == schema.names:
        return rows
    return rows.select(
        [
            F.col(name).cast(casts[name]) if name in casts else name
            for name in schema.names
        ]
    )


def open_table(
    spark: SparkSession, location: str, schema: StructType, symbol: str | None = None
) -> DataFrame:
    """Read all columns of a Parquet or CSV table. CSV columns are typed by ``schema`` or default to strings.

    If ``symbol`` is given, filter on it, or add it as a literal when the table has no symbol column.
    """
    name = files.first_data_file(spark, location)
    if name is None and "_SUCCESS" in files.list_names(spark, location):
        return create_local_dataframe(spark, [], schema)
    if ".csv" in (name or location.rsplit("/", 1)[-1]):
        df = csv_tables.open_csv(spark, location, schema)
    else:
        df = spark.read.parquet(location)
    if symbol and "symbol" not in df.columns:
        return df.withColumn("symbol", F.lit(symbol))
    return df.where(F.col("symbol") == symbol) if symbol else df


def read_table(
    spark: SparkSession, location: str, schema: StructType, symbol: str | None = None
) -> DataFrame:
    """Read the declared columns of a Parquet or CSV table.

    Missing columns raise an error, whereas passing the schema to Spark's reader would fill them with nulls.
    """
    return conform_to_schema(
        open_table(spark, location, schema, symbol), schema, location
    )


def store_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` and read it back."""
    spark = rows.sparkSession
    files.require_replaceable(spark, location, ".parquet")
    rows.write.parquet(location, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(location)


def append_idempotent(rows: DataFrame, location: str, delivery_id: str) -> None:
    """Append a delivery to a Parquet table as its own partition, unless it is already committed."""
    partition_path = files.join_path(
        location, f"delivery={quote(delivery_id, safe='')}"
    )
    if "_SUCCESS" not in files.list_names(rows.sparkSession, partition_path):
        store_parquet(rows, partition_path)


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read all delivery partitions of a table, merging their schemas."""
    return spark.read.option("mergeSchema", True).parquet(location).drop("delivery")


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent_dir, separator, name = location.rstrip("/").rpartition("/")
    # The file source requires a directory or glob, so pass a single file as a glob matching only that file.
    is_file = files.list_names(spark, location) == [name]
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}" if is_file else location)


def landed_location(data_dir: str, name: str) -> str:
    """Return the path of the landing table ``name`` under ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table from ``data_dir``."""
    return read_table(spark, landed_location(data_dir, name), LANDED_TABLES[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table from ``data_dir`` as a stream."""
    return read_stream(spark, landed_location(data_dir, name), LANDED_TABLES[name])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted parameters) via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
