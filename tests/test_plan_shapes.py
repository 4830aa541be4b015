"""Test the physical plan properties that let queries scale to large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, session_settings
from tickertone.operators.joins import join_skewed
from tickertone.plans.catalog import named_queries
from tickertone.sources.keyed_table import KeyedTable


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(
            named_queries()[name](spark, str(awkward_dir))
        )


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "title" not in plan("daily_sentiment")
    ledger_plan = plan("backtest_ledger")
    assert (
        "ReadSchema: struct<symbol:string,trade_date:date,close_price:double>"
        in ledger_plan
    )
    assert "In(predicted_signal, [-1,0,1])" in ledger_plan


def test_page_and_article_json_are_each_parsed_once(plan):
    assert plan("scan_news_pages").count("from_json(") == 2


def test_top_headlines_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("override_headlines"))


def test_skew_join_splits_hot_key_when_lookup_is_aggregated_by_join_key(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    with session_settings(spark, skew_conf):
        joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_read_after_small_upsert_does_not_shuffle_stored_rows(spark, tmp_path):
    df = spark.range(1000).withColumn("version", F.lit(1))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.upsert(df)
    table.upsert(df.filter("id = 7").withColumn("version", F.lit(2)))
    assert "Exchange hashpartitioning" not in get_executed_plan(table.read())
    assert_same_rows(table.read().filter("version = 2"), [(7, 2)])
