"""Time series window specs and the return calculations that most other operators build on.

A series has one row per date, so its length is bounded by the date range regardless of table size.
Duplicate rows and articles are therefore always aggregated before a series window is applied.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.functions.trading import log_return, simple_return
from tickertone.session import repartition_by_size

# About 250,000 bars in Parquet.
_STORED_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class Series:
    """The partition keys and ordering column of a time series. Together they uniquely identify a row."""

    keys: tuple[str, ...]
    order: str = "trade_date"

    def by(self, *extra_keys: str) -> Series:
        """Return a series with extra partition keys. Data partitioned by the current keys needs no new shuffle."""
        return Series((*self.keys, *extra_keys), self.order)

    @cached_property
    def ordered(self) -> WindowSpec:
        """Ordered window for ``lag``, ``lead`` and ``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Expanding window from the first row through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def earlier(self) -> WindowSpec:
        """Expanding window that excludes the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last_rows(self, count: int) -> WindowSpec:
        """Return a rolling window of ``count`` rows ending at the current row."""
        if count < 1:
            raise ValueError(f"a window needs at least one row, got {count}")
        return self.ordered.rowsBetween(1 - count, Window.currentRow)

    def shifted(self, value: Column, offset: int) -> Column:
        """Shift ``value`` by ``offset`` rows: lead if positive, lag if negative."""
        return F.lead(value, offset).over(self.ordered) if offset else value

    def filled(self, value: Column) -> Column:
        """Forward-fill nulls with the latest non-null value."""
        return F.last(value, ignorenulls=True).over(self.so_far)


BY_SYMBOL = Series(("symbol",))
BY_MODEL = BY_SYMBOL.by("model_name")


def with_filled_close(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add ``filled_close``, the forward-filled close price. Leading nulls remain null."""
    return bars.withColumn("filled_close", series.filled(F.col("close_price")))


def with_row_number(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add a 1-based ``row_number`` within each series, unless the column already exists."""
    return (
        df
        if "row_number" in df.columns
        else df.withColumn("row_number", F.row_number().over(series.ordered))
    )


def with_simple_return(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add ``filled_close``, its ``simple_return`` relative to the previous row, and ``row_number``.

    Indicators and labels all depend on these columns, so the input is returned unchanged if it has all three.

    Otherwise it is also repartitioned by the series keys. Downstream steps widen the rows and buffer several
    sorts at once, which adaptive query execution cannot anticipate from the small shuffle size.
    """
    if {"filled_close", "simple_return", "row_number"} <= set(bars.columns):
        return bars
    repartitioned_df = repartition_by_size(
        bars, *series.keys, bytes_per_task=_STORED_BYTES_PER_TASK
    )
    return (
        with_row_number(with_filled_close(repartitioned_df, series), series)
        .withColumn(
            "_previous_close",
            F.last(F.col("close_price"), ignorenulls=True).over(series.earlier),
        )
        .withColumn(
            "simple_return",
            simple_return(F.col("_previous_close"), F.col("filled_close")),
        )
        .drop("_previous_close")
    )


def with_forward_return(
    df: DataFrame, name: str = "forward_log_return", series: Series = BY_SYMBOL
) -> DataFrame:
    """Add the forward log return of a position held from this row's close to the next row's close."""
    close = F.col("close_price")
    return df.withColumn(name, log_return(close, series.shifted(close, 1)))
