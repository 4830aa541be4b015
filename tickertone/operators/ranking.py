"""Exact ranks, quantiles and medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Mapping[str, Column],
    order_by: Sequence[str],
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group and the ``group_size``.

    ``buckets`` split a group into contiguous ranges, so their ordering must agree with ``order_by``.
    Each bucket is ranked in its own window partition, and only the bucket counts are combined per
    group. ``df`` is scanned twice.
    """
    bucket_keys = [*keys, *buckets]
    bucketed_df = df.withColumns(dict(buckets))
    bucket_window = Window.partitionBy(*keys).orderBy(*buckets)
    bucket_size = F.col("count")
    offsets_df = (
        bucketed_df.groupBy(bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum(bucket_size).over(bucket_window) - bucket_size).alias(
                "_ranked_before"
            ),
            F.sum(bucket_size).over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    return (
        bucketed_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)),
        )
        .join(offsets_df, bucket_keys)
        .withColumn("rank", F.col("rank") + F.col("_ranked_before"))
        .drop("_ranked_before", *buckets)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, num_bins: int
) -> DataFrame:
    """Compute exact ``quantiles`` of a finite column per group.

    Quantile k, starting at 1, is the ``ceil(k * n / num_bins)``-th smallest value. Values are first
    counted in logarithmic buckets with a relative width of about 0.1%. Fewer than ``num_bins`` buckets
    per group contain a quantile, and only their distinct values are shuffled and sorted. Those buckets
    are broadcast, so the number of groups should be small. ``df`` is scanned twice.
    """
    keys = list(keys)
    value = F.col(column)
    count = F.col("count")
    preceding_count = F.col("_before")
    # The smallest positive double is 2 ** -1074, so the magnitude is positive and applying the sign preserves order.
    magnitude = F.floor((F.log2(F.abs(value)) + 1075) * 1024)
    bucketed_df = df.withColumn(
        "_band", F.coalesce(F.signum(value) * magnitude, F.lit(0.0))
    )
    cut_points = F.transform(
        F.lit(list(range(1, num_bins))), lambda k: k * F.col("_total")
    )

    def filter_cut_points(end_rank: Column) -> Column:
        return F.filter(
            cut_points,
            lambda cut: ((end_rank - count) * num_bins < cut)
            & (cut <= end_rank * num_bins),
        )

    quantile_buckets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "_before": F.sum(count).over(Window.partitionBy(keys).orderBy("_band"))
                - count,
                "_total": F.sum(count).over(Window.partitionBy(keys)),
            }
        )
        .filter(F.size(filter_cut_points(preceding_count + count)) > 0)
        .drop("count")
    )
    return (
        bucketed_df.join(F.broadcast(quantile_buckets_df), [*keys, "_band"])
        .groupBy(*quantile_buckets_df.columns, value)
        .count()
        .withColumn(
            "_in_band",
            F.sum(count).over(Window.partitionBy(*keys, "_band").orderBy(value)),
        )
        .select(
            *keys,
            value,
            F.explode(filter_cut_points(preceding_count + F.col("_in_band"))),
        )
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(value)).alias("quantiles"))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact median of a non-null column per group, averaging the middle two values for even counts.

    Spark's ``median`` holds a whole group in one task's memory. This instead bounds the median with
    approximate percentiles and clamps values to those bounds. Only the distinct values within the
    bounds, a few per ``accuracy`` rows, are sorted together. ``df`` is scanned twice.
    """
    keys = list(keys)
    value = F.col(column)
    count = F.col("count")
    # percentile_approx returns the value at or below a quantile, so negate the values to find the upper bound.
    tail_fraction = F.lit(max(0.5 - 2.0 / accuracy, 0.0))
    bounds_df = df.groupBy(keys).agg(
        F.percentile_approx(value, tail_fraction, accuracy).alias("_low"),
        (-F.percentile_approx(-value, tail_fraction, accuracy)).alias("_high"),
    )
    clamped = F.greatest(F.col("_low"), F.least(F.col("_high"), value))
    cumulative_count = F.col("_through")
    total = F.col("_total")
    lower_middle = F.min(F.when(cumulative_count * 2 >= total, value))
    upper_middle = F.min(F.when(cumulative_count * 2 > total, value))
    return (
        df.join(bounds_df, keys)
        .groupBy(*keys, clamped.alias(column))
        .count()
        .withColumns(
            {
                "_through": F.sum(count).over(Window.partitionBy(keys).orderBy(value)),
                "_total": F.sum(count).over(Window.partitionBy(keys)),
            }
        )
        .groupBy(keys)
        .agg((lower_middle / 2.0 + upper_middle / 2.0).alias(name))
    )
