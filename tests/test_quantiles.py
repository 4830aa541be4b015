"""Test exact quantiles over large groups. All values are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickertone.operators.ranking import exact_quantiles
from tickertone.sources.schemas import DOUBLE, TEXT, schema
from tickertone.sources.tables import create_local_dataframe


def count_shuffled_rows(plan):
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_only_values_near_a_quantile_are_shuffled(spark):
    df = spark.range(0, 200_000, numPartitions=2).select(
        (F.col("id") % 2).alias("name"), (F.col("id") + 1e6).alias("value")
    )
    quartiles_df = exact_quantiles(df, ["name"], "value", 4)
    expected = {
        name: [1e6 + 50_000 * k - 2 + name for k in (1, 2, 3)] for name in (0, 1)
    }
    assert dict(quartiles_df.collect()) == expected
    assert (
        0
        < count_shuffled_rows(
            quartiles_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 20_000
    )


@pytest.mark.parametrize("parts", [2, 10])
def test_quantiles_match_sort_based_reference(spark, parts):
    rng = random.Random(1)
    groups = {
        "single": [3.0],
        "few": [-1e300, 5e-324, 1e300],
        "constant": [7.5] * 40,
        "mostly zero": [0.0] * 70 + [-0.0] * 15 + [1.0] * 15,
        "one band": [1000 + rng.random() / 100 for _ in range(333)],
        "both signs": [rng.gauss(0, 50) for _ in range(1001)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = exact_quantiles(
        create_local_dataframe(spark, rows, schema(name=TEXT, value=DOUBLE)),
        ["name"],
        "value",
        parts,
    )
    assert dict(result_df.collect()) == {
        name: [
            sorted(values)[math.ceil(k * len(values) / parts) - 1]
            for k in range(1, parts)
        ]
        for name, values in groups.items()
    }
