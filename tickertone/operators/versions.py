"""Deduplicate versioned rows and compare table snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*version_cols)).alias("_chosen")
    )
    return deduplicated_df.select(
        [name if name in keys else f"_chosen.{name}" for name in df.columns]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``version_cols``.

    Uses an aggregation rather than a window, so a key with many versions is reduced
    map-side before the shuffle.
    """
    return _deduplicate_by_key(df, keys, version_cols, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key according to ``version_cols``."""
    return _deduplicate_by_key(df, keys, version_cols, F.min_by)


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows inserted or updated in ``new_df``, plus deleted keys flagged with ``is_removed``."""
    value_cols = [name for name in new_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    return (
        old_df.select(*keys, F.struct(*value_cols).alias("_old"))
        .join(
            new_df.select(*keys, F.struct(*value_cols).alias("_new")),
            list(keys),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(*keys, "_new.*", new.isNull().alias("is_removed"))
    )


def with_previous(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the matching row in ``old_df``. It is null for new keys."""
    return new_df.join(
        old_df.select(*keys, F.struct(*columns).alias("previous")), list(keys), "left"
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches by column name and add ``batch_name``. Missing columns are null and duplicates are kept."""
    tagged_dfs = [
        df.select(F.lit(name).alias("batch_name"), "*") for name, df in batches.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
