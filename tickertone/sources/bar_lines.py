"""Parse daily price bars from the raw lines of CSV price downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import parse_iso_date
from tickertone.functions.numeric import nan_to_null
from tickertone.sources.schemas import BAR_VALUES, PRICE_COLUMNS

# Header line of every download; it also defines the field order.
HEADER = "Date,Adj Close,Close,High,Low,Open,Volume"

LINE_VERSION = ["fetched_at", "line_id"]

_PRICE_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?|NaN)?"
_VOLUME_PATTERN = r"(?:[0-9]{1,18}|NaN)?"
_NUMERIC_FIELDS_PATTERN = (
    rf"\A[^,]*+(?:,{_PRICE_PATTERN}){{{len(PRICE_COLUMNS)}}},{_VOLUME_PATTERN}\z"
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest into bar columns. Invalid lines get nulls and a rejection ``reason``."""
    line = F.col("csv_line")
    fields = F.col("_fields")
    trade_date = F.col("trade_date")
    reason = (
        F.when(line.isNull() | (F.size(fields) != 1 + len(BAR_VALUES)), "bad_shape")
        .when(trade_date.isNull(), "bad_date")
        .when(~line.rlike(_NUMERIC_FIELDS_PATTERN), "bad_number")
    )
    bar_columns = {"trade_date": trade_date}
    for position, name in enumerate(PRICE_COLUMNS, start=1):
        bar_columns[name] = nan_to_null(F.get(fields, position).try_cast("double"))
    bar_columns["volume"] = F.get(fields, len(BAR_VALUES)).try_cast("bigint")
    is_valid = F.col("reason").isNull()
    return (
        lines_df.filter(~line.eqNullSafe(HEADER))
        .withColumn("_fields", F.split(line, ","))
        .withColumn("trade_date", parse_iso_date(F.get(fields, 0)))
        .withColumn("reason", reason)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in bar_columns.items()}
        )
        .drop("_fields")
    )


def classify_lines(parsed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Set each parsed line's status to ``loaded``, ``superseded`` (by a newer line) or its rejection reason.

    Joining on the unique ``line_id`` avoids skew from dates that were downloaded many times.
    """
    loaded_ids_df = loaded_df.select("line_id", F.lit("loaded").alias("_outcome"))
    status = F.coalesce("reason", "_outcome", F.lit("superseded"))
    return parsed_df.join(loaded_ids_df, "line_id", "left").select(
        "line_id", "symbol", status.alias("line_status"), "trade_date", *BAR_VALUES
    )
