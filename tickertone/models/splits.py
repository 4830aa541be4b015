"""Chronological train/test splits of the joined daily data."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.labels import STANDARD_BARRIERS
from tickertone.operators.series import BY_SYMBOL, Series

TEST_SHARE = 0.3
# Number of future rows whose returns a label depends on.
LOOK_AHEAD = STANDARD_BARRIERS.horizon - 1


def size_of_test_set(row_count: Column, test_share: float = TEST_SHARE) -> Column:
    """Return ``ceil(row_count * test_share)``, using decimals so float error cannot round up an exact multiple."""
    return F.ceil(row_count * F.lit(Decimal(str(test_share)))).cast("bigint")


def chronological_split(
    daily_df: DataFrame,
    test_share: float = TEST_SHARE,
    look_ahead: int = LOOK_AHEAD,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Set ``split_name`` to ``test`` for the latest rows of each series and to ``train`` for the rest.

    ``near_test`` flags training rows whose labels may leak returns from the test period.
    """
    row_count = F.count("*").over(series.whole)
    row_number = F.col("_position")
    last_train_row = F.col("_last_train")
    return (
        daily_df.withColumns(
            {
                "_position": F.row_number().over(series.ordered),
                "_last_train": row_count - size_of_test_set(row_count, test_share),
            }
        )
        .withColumns(
            {
                "split_name": F.when(row_number > last_train_row, "test").otherwise(
                    "train"
                ),
                "near_test": row_number.between(
                    last_train_row - (look_ahead - 1), last_train_row
                ),
            }
        )
        .drop("_position", "_last_train")
    )


def is_train() -> Column:
    """Return a predicate matching the training rows of a chronological split."""
    return F.col("split_name") == "train"


@dataclass(frozen=True)
class Period:
    """A date range, shared by all symbols, for evaluating a model trained on earlier rows."""

    start: datetime.date
    end: datetime.date

    def rows(self, daily_df: DataFrame) -> DataFrame:
        """Filter to rows within the period."""
        return daily_df.filter(F.col("trade_date").between(self.start, self.end))

    def training_rows(self, daily_df: DataFrame) -> DataFrame:
        """Filter the output of ``with_label_end`` to rows whose label horizon ends before the period starts."""
        return daily_df.filter(F.col("label_end") < self.start)


def with_label_end(daily_df: DataFrame, look_ahead: int = LOOK_AHEAD) -> DataFrame:
    """Add ``label_end``, the last date a row's label depends on, so any cut-off can be applied as a simple filter."""
    return daily_df.withColumn(
        "label_end", BY_SYMBOL.shifted(F.col("trade_date"), look_ahead)
    )


def _cumulative_counts_by_date(daily_df: DataFrame) -> DataFrame:
    """Return one row per date, with the row count before that date (``earlier``) and overall (``total``)."""
    count = F.col("count")
    date_window = Window.orderBy("trade_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_df.groupBy("trade_date")
        .count()
        .withColumns(
            {
                "earlier": F.sum(count).over(date_window) - count,
                "total": F.sum(count).over(unbounded_window),
            }
        )
    )


def latest_period(daily_df: DataFrame, test_share: float = TEST_SHARE) -> Period | None:
    """Return the shortest trailing period with at least ``test_share`` of the rows, or None for empty input."""
    trade_date = F.col("trade_date")
    total = F.col("total")
    meets_test_size = total - F.col("earlier") >= size_of_test_set(total, test_share)
    start, end = (
        _cumulative_counts_by_date(daily_df)
        .agg(F.max(F.when(meets_test_size, trade_date)), F.max(trade_date))
        .first()
    )
    return Period(start, end) if start else None


def equal_blocks(daily_df: DataFrame, block_count: int) -> dict[int, Period]:
    """Split the date range into numbered blocks with roughly equal row counts. No date spans two blocks."""
    block_index = F.call_function("div", F.col("earlier") * block_count, F.col("total"))
    bounds = (
        _cumulative_counts_by_date(daily_df)
        .groupBy(block_index)
        .agg(F.min("trade_date"), F.max("trade_date"))
    )
    return {index: Period(start, end) for index, start, end in sorted(bounds.collect())}


def half_years(daily_df: DataFrame) -> list[Period]:
    """Return a period for each half-year with data, from 1 January or 1 July to its last trade date."""
    trade_date = F.col("trade_date")
    start = F.make_date(
        F.year(trade_date), F.when(F.month(trade_date) < 7, 1).otherwise(7), F.lit(1)
    )
    return [
        Period(*bounds)
        for bounds in sorted(daily_df.groupBy(start).agg(F.max(trade_date)).collect())
    ]
