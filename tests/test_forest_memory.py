"""Forest training must fit in executor memory without changing results. All features and labels are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import day
from tickertone import session
from tickertone.models.features import FEATURES
from tickertone.sources.workspace import materialize


@pytest.fixture(scope="module")
def days(spark):
    row_id = F.col("id")
    features_df = spark.range(0, 1600, numPartitions=1).select(
        (row_id % 4).cast("string").alias("symbol"),
        F.date_add(F.lit(day(1)), (row_id / 4).cast("int")).alias("trade_date"),
        *[F.rand(seed).alias(name) for seed, name in enumerate(FEATURES)],
    )
    return materialize(
        features_df.withColumn("barrier_label", (F.col("rsi") * 3).cast("int") - 1),
        "days",
    )


def test_local_session_storage_memory_is_a_fraction_of_heap(spark):
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert max_heap_bytes / 4 < session.storage_memory(spark) < max_heap_bytes
