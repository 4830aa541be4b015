"""Read and write CSV tables with lossless round trips.

Files follow RFC 4180 and have a header. Nulls are written as empty fields and empty strings as ``""``,
so no string has to be reserved as a null marker.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from tickertone.sources import files
from tickertone.sources.schemas import TEXT

# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
ROWS_PER_FILE = 1_000_000

# Headers in price downloads and flattened news pages that snake-casing alone does not map to our column names.
HEADER_ALIASES = {
    "Date": "trade_date",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Label": "barrier_label",
    "Signal": "barrier_label",
    "id": "article_id",
    "attributes.publishOn": "published_at",
    "attributes.title": "title",
    "attributes.commentCount": "comment_count",
    "label": "sentiment_label",
}

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# The parser reads an unquoted empty field as nullValue. Setting it to a sentinel that no file contains
# makes unquoted empty fields the only nulls and preserves quoted empty strings.
_EMPTY_SENTINEL = uuid.uuid4().hex
_NESTED_TYPES = (ArrayType, MapType, StructType)


def normalize_header(header: str) -> str:
    """Map a CSV header to its canonical column name, using a known alias or falling back to snake case."""
    return HEADER_ALIASES.get(header) or re.sub(
        r"[^a-z0-9]+", "_", header.lower()
    ).strip("_")


def write_csv(rows: DataFrame, location: str) -> None:
    """Write rows as CSV, overwriting any existing CSV table. Nested columns are serialized as JSON."""
    files.require_replaceable(rows.sparkSession, location, ".csv")
    nested = {
        field.name: F.to_json(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    flat_df = rows.withColumns(nested) if nested else rows
    flat_df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        location, mode="overwrite"
    )


def write_csv_per_symbol(
    rows: DataFrame, location: str, columns: Sequence[Column], sort_by: str
) -> None:
    """Write ``columns`` as one sorted file per ``symbol=ABC`` partition, overwriting all existing partitions."""
    files.require_replaceable(
        rows.sparkSession, location, ".csv", partitioned_by="symbol"
    )
    sorted_df = (
        rows.repartition("symbol")
        .sortWithinPartitions("symbol", sort_by)
        .select(*columns, "symbol")
    )
    writer = sorted_df.write.options(
        **_WRITE_OPTIONS, emptyValue="", partitionOverwriteMode="static"
    )
    checksum_options = files.no_checksum_options(rows.sparkSession, location)
    writer.options(**checksum_options).partitionBy("symbol").csv(
        location, mode="overwrite"
    )


def read_csv(
    spark: SparkSession, location: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with ``schema``, failing on a header mismatch or a malformed row."""
    nested = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    flat_schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in nested else field
            for field in schema
        ]
    )
    reader = spark.read.schema(flat_schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        nullValue=_EMPTY_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    with files.batched_listing(spark):
        df = reader.csv(location)
    return (
        df.withColumns(
            {name: F.from_json(name, dtype) for name, dtype in nested.items()}
        )
        if nested
        else df
    )


def require_parsed(parsed_value: Column, raw_value: Column, name: str) -> Column:
    """Return ``parsed_value``, or fail the job with the column name if a non-blank ``raw_value`` parsed to null."""
    error_message = F.concat(
        F.lit(f"Column {name} has the unreadable cell "), raw_value
    )
    return F.coalesce(
        parsed_value, F.when(F.trim(raw_value) != "", F.raise_error(error_message))
    )


def _parse_number(name: str, dtype: DataType) -> Column:
    """Cast a string column to a numeric type, accepting pandas-style ``inf`` and integers written as ``17.0``."""
    raw_value = F.col(name)
    normalized = (
        F.regexp_replace(raw_value, r"\.0*\z", "")
        if isinstance(dtype, IntegralType)
        else raw_value
    )
    return require_parsed(normalized.try_cast(dtype), raw_value, name)


def open_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read any CSV table and normalize its column names. Columns not in ``schema`` are read as strings.

    Unnamed row index columns are dropped. If several headers normalize to the same name, the first is kept.
    """
    with files.batched_listing(spark):
        lines_df = spark.read.text(location, lineSep="\n")
    first_line = lines_df.first()
    if first_line is None:
        raise ValueError(f"{location} has no header")
    # Declare partition columns too, or type inference would read a symbol like 007 as a number.
    headers = [*next(csv.reader([first_line.value])), *lines_df.columns[1:]]
    names = [normalize_header(header) for header in headers]
    dtypes = {
        name: schema[name].dataType if name in schema.names else TEXT for name in names
    }
    casts = {
        name: _parse_number(name, dtype)
        for name, dtype in dtypes.items()
        if isinstance(dtype, NumericType)
    }
    fields = [
        StructField(header or _EMPTY_SENTINEL, TEXT if name in casts else dtypes[name])
        for header, name in zip(headers, names, strict=True)
    ]
    df = read_csv(
        spark,
        location,
        StructType(fields),
        "\r\n" if first_line.value.endswith("\r") else "\n",
    )
    output_names = [
        name if name and name not in names[:index] else _EMPTY_SENTINEL
        for index, name in enumerate(names)
    ]
    return df.toDF(*output_names).drop(_EMPTY_SENTINEL).withColumns(casts)


def store_csv(rows: DataFrame, location: str) -> DataFrame:
    """Write rows as CSV and read the table back."""
    write_csv(rows, location)
    return read_csv(rows.sparkSession, location, rows.schema)
