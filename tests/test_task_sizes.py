"""Tests that the task count of price history windows scales with input size. All prices are synthetic."""

from unittest import mock
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day
from tickertone.operators import alignment, indicators, labels, series
from tickertone.operators.bars import clean_bars
from tickertone.session import repartition_by_size
from tickertone.sources.schemas import PRICE_COLUMNS
from tickertone.sources.tables import store_parquet

DAYS = 80


def stored_bars(spark, output_dir, num_symbols):
    row_id = F.col("id")
    bars_df = spark.range(0, num_symbols * DAYS, numPartitions=1).select(
        (row_id % num_symbols).cast("string").alias("symbol"),
        F.date_add(F.lit(day(1)), (row_id / num_symbols).cast("int")).alias(
            "trade_date"
        ),
        *[(10 + F.rand(seed)).alias(name) for seed, name in enumerate(PRICE_COLUMNS)],
        row_id.alias("volume"),
    )
    return store_parquet(bars_df, str(output_dir / str(num_symbols)))


def max_partition_rows(df):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("ema_20").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def assert_partition_size_bounded(spark, output_dir, transform):
    num_symbols = 40 * spark.sparkContext.defaultParallelism
    small_df, large_df = (
        stored_bars(spark, output_dir, count)
        for count in (num_symbols, 6 * num_symbols)
    )
    with mock.patch.object(series, "_STORED_BYTES_PER_TASK", 160 << 10, create=True):
        small_result_df = transform(small_df)
        large_result_df = transform(large_df)
    assert max_partition_rows(large_result_df) < 2 * max_partition_rows(small_result_df)
    assert (
        large_result_df.rdd.getNumPartitions()
        >= 5 * spark.sparkContext.defaultParallelism
    )


def test_labelling_scales_partition_count_not_size(spark, tmp_path):
    assert_partition_size_bounded(spark, tmp_path, labels.labelled_features)


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark):
    df = spark.sparkContext.parallelize([("A",), ("B",)], 3).toDF("symbol string")
    repartitioned_df = repartition_by_size(df, "symbol", bytes_per_task=1)
    assert repartitioned_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(repartitioned_df, df)


def test_latest_indicators_scales_partition_count_not_size(spark, tmp_path):
    assert_partition_size_bounded(
        spark,
        tmp_path,
        lambda bars_df: indicators.latest_indicators(clean_bars(bars_df)),
    )


def test_news_join_scales_partition_count_not_size(spark, tmp_path):
    def join_news(df):
        news_df = df.select(
            "symbol",
            F.col("trade_date").alias("publish_date"),
            F.lit(5.0).alias("sentiment_score"),
        )
        return alignment.joined_days(
            alignment.align_days(indicators.with_indicators(df), news_df)
        )

    with mock.patch.object(alignment, "_STORED_BYTES_PER_TASK", 320 << 10, create=True):
        assert_partition_size_bounded(spark, tmp_path, join_news)
