"""Helpers for building small synthetic tables and comparing them with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone import cli
from tickertone.plans.catalog import equivalent_sql
from tickertone.sources import schemas
from tickertone.sources.tables import create_local_dataframe


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples with timestamps in UTC, sorted by non-float columns and then by float columns."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = [tuple(map(_normalize_value, row)) for row in table]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        floats = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return non_floats, [
            (False, 0) if value is None or math.isnan(value) else (True, value)
            for value in floats
        ]

    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    return sorted(rows, key=sort_key)


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables contain the same rows, ignoring row order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert all(
            _values_equal(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the landed tables in ``data_dir``, with ``tables`` overriding those of the same name."""
    with duckdb.connect() as connection:
        for name in {*schemas.LANDED_TABLES, *tables}:
            if name in tables:
                connection.register(name, tables[name])
            else:
                connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(
                    name
                )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the total rows output by a DataFrame's Parquet scans. The DataFrame must already have been collected."""

    def sum_scan_rows(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_scan_rows(plan.plan())
        node_rows = (
            plan.metrics().apply("numOutputRows").value()
            if plan.nodeName().startswith("Scan parquet")
            else 0
        )
        return node_rows + sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_scan_rows(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def expected_rows(data_dir: Path, query_name: str, **tables: pa.Table) -> pa.Table:
    """Return a query's expected result by running its equivalent SQL in DuckDB."""
    return run_sql(data_dir, equivalent_sql(query_name), **tables)


def create_landed_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the named landed table's schema. Row values must be in column order."""
    return create_local_dataframe(spark, rows, schemas.LANDED_TABLES[name])


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(day_number)


def create_bars_df(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    """Create cleaned bars on consecutive days. Each keyword argument maps a symbol to its close prices."""
    rows = [
        (symbol, day(n), close)
        for symbol, prices in closes.items()
        for n, close in enumerate(prices, start=1)
    ]
    bar_schema = schemas.schema(
        symbol=schemas.TEXT, trade_date=schemas.DATE, close_price=schemas.DOUBLE
    )
    return create_local_dataframe(spark, reversed(rows), bar_schema)


def column(df: DataFrame, name: str) -> list:
    """Return a column's values ordered by trade date."""
    return (
        df.select("trade_date", name).toArrow().sort_by("trade_date")[name].to_pylist()
    )


def command(spark: SparkSession, *args: object) -> int:
    """Run a CLI command on the test session and return its exit code."""
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))
