"""Read and write single-stock CSV files in a pandas-compatible format.

These files have no symbol column. The symbol comes from the caller or from a ``symbol=ABC``
partition directory, which lets one job read the files of many stocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CLASSES, label_distribution
from tickertone.functions.text import is_label_counts, extract_label_count
from tickertone.sources.csv_tables import require_parsed, write_csv_per_symbol
from tickertone.sources.schemas import BOOLEAN, DOUBLE, JOINED_DAYS, LABELLED_BARS
from tickertone.sources.tables import read_table

# Maps the established CSV headers to our column names.
BAR_HEADERS = {
    "Date": "trade_date",
    "Adj Close": "adj_close",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Volume": "volume",
    "Label": "barrier_label",
    "SMA_20": "sma_20",
    "SMA_50": "sma_50",
    "EMA_20": "ema_20",
    "Volatility_20": "volatility_20",
    "RSI": "rsi",
    "Momentum_10": "momentum_10",
}
JOINED_HEADERS = {
    "publish_date": "trade_date",
    **BAR_HEADERS,
    **{name: name for name in JOINED_DAYS.names if name not in LABELLED_BARS.names},
}

# pandas stores integer columns that contain nulls as floats.
_NULLABLE_COUNT_COLUMNS = ("comment_count", "total_comments", "article_count")

# Label counts with sorted, known labels and plain positive numbers differ from our JSON only in quotes and spaces.
_CANONICAL_ENTRY_TEMPLATE = (
    r"""(?:(?:'{0}'|"{0}"): ?[1-9][0-9]{{0,17}}(?:, ?(?=['"])|(?=\}})))?"""
)
_CANONICAL_COUNTS_PATTERN = (
    r"\A\{" + "".join(map(_CANONICAL_ENTRY_TEMPLATE.format, sorted(CLASSES))) + r"\}\z"
)


def _format_pandas_cell(df: DataFrame, name: str) -> Column:
    """Format a column to match pandas CSV output."""
    value = F.col(name)
    dtype = df.schema[name].dataType
    if name in _NULLABLE_COUNT_COLUMNS:
        return F.concat(value.cast("string"), F.lit(".0"))
    if name == "label_distribution":
        return F.regexp_replace(F.translate(value, '"', "'"), "[:,]", "$0 ")
    if dtype == BOOLEAN:
        return F.when(value, "True").when(~value, "False")
    if dtype == DOUBLE:
        return (
            F.when(value == math.inf, "inf")
            .when(value == -math.inf, "-inf")
            .otherwise(value.cast("string"))
        )
    return value


def write_stock_files(
    df: DataFrame, location: str, headers: dict[str, str], sort_by: str
) -> None:
    """Write one CSV file per symbol, ordered by ``sort_by``, overwriting any existing output."""
    write_csv_per_symbol(
        df,
        location,
        [
            _format_pandas_cell(df, name).alias(header)
            for header, name in headers.items()
        ],
        sort_by,
    )


def write_joined_files(joined_df: DataFrame, location: str) -> None:
    """Write the joined daily table as one CSV file per symbol, sorted by trade date."""
    write_stock_files(joined_df, location, JOINED_HEADERS, "trade_date")


def read_joined_days(
    spark: SparkSession, location: str, symbol: str | None = None
) -> DataFrame:
    """Read a joined table or single-stock files, normalizing single- or double-quoted label counts to JSON."""
    text = F.col("label_distribution")
    decoded = label_distribution(
        {name: extract_label_count(text, name) for name in CLASSES}
    )
    counts = F.when(
        text.rlike(_CANONICAL_COUNTS_PATTERN), F.translate(text, "' ", '"')
    ).when(is_label_counts(text), decoded)
    joined_df = read_table(spark, location, JOINED_DAYS, symbol)
    return joined_df.withColumn(
        "label_distribution", require_parsed(counts, text, "label_distribution")
    )
