"""Helpers for running NumPy code on the executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import typing
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm import ragged
from tickertone.llm.texts import unique_name
from tickertone.sources import files
from tickertone.sources.workspace import create_scratch_folder

Arrays = dict[str, np.ndarray]
Columns = Sequence[np.ndarray | pa.Array | list]

# Sized so that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 18

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there."""
    context = spark.sparkContext
    # If the package is not a directory, it was imported from an archive that spark-submit already distributes.
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = files.join_path(
        create_scratch_folder(spark, "package"), f"{unique_name(_PACKAGE_DIR.name)}.zip"
    )
    files.write_bytes(spark, location, buffer.getvalue())
    context.addPyFile(location)
    _contexts_with_package.add(context)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes or list elements, without splitting any value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    boundaries = ragged.run_offsets(ragged.lengths_to_offsets(lengths)[:-1] // size)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the schema's types. Unsigned fingerprints are reinterpreted as signed longs."""
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        arrays.append(
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def dump_arrays(arrays: Arrays) -> bytes:
    """Serialize named arrays to bytes."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def load_arrays(content: bytes) -> Arrays:
    """Deserialize the output of :func:`dump_arrays`."""
    return dict(np.load(io.BytesIO(content)))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches and convert the columns it yields to ``schema``."""
    ship_package(rows.sparkSession)
    pa_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(columns, pa_schema) for columns in function(batches)
        ),
        schema,
    )


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, of: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``size`` bytes or list elements, measured on the column ``of``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[of], size)
    )


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to blocks of rows sized by their ``text`` column. It may return any number of rows."""
    return map_partitions(rows, lambda batches: map(function, blocks(batches)), schema)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    function: Callable[[pa.Array], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``function`` computes from slices of ``source``. All other columns stay in the JVM."""
    ship_package(rows.sparkSession)
    pa_schema = arrow_schema(schema)

    def compute(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, size):
                yield to_record_batch(
                    function(values[row_slice]), pa_schema
                ).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it for a later filter.
    compute_udf = F.arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    result_col = unique_name("result")
    fields = {name: F.col(result_col)[name] for name in pa_schema.names}
    return (
        rows.withColumn(result_col, compute_udf(source))
        .withColumns(fields)
        .drop(result_col)
    )
