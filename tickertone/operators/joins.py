"""Join helpers that control the physical join strategy for large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.series import BY_SYMBOL, Series


def join_on_day(
    df: DataFrame, daily_df: DataFrame, how: str = "inner", series: Series = BY_SYMBOL
) -> DataFrame:
    """Sort-merge join ``df`` to a table with one row per series and date.

    The daily table grows with the data, but its files compress so well that Spark would broadcast
    millions of rows. It is already partitioned by the join key, so a sort-merge join is cheap.
    """
    return df.join(daily_df.hint("merge"), [*series.keys, series.order], how)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join where ``df`` may have skewed keys. ``lookup`` must have no null keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A side just aggregated by the join key would skip its shuffle, so the key is wrapped in a struct to force one.
    """
    join_key = F.struct(*keys).alias("_key")
    value_cols = [name for name in lookup.columns if name not in keys]
    return (
        df.select("*", join_key)
        .join(lookup.select(join_key, *value_cols), "_key", how)
        .drop("_key")
    )
