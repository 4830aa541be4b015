"""A separate random forest for every symbol, all trained in one Spark job."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.trading import SELL, SIGNALS
from tickertone.models import trees
from tickertone.models.features import feature_array
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings
from tickertone.models.splits import is_train
from tickertone.operators.series import BY_SYMBOL
from tickertone.session import repartition_by_size
from tickertone.sources.schemas import BAR_KEY

# Pickle the trees module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(trees)

# Target workload per group (tree count times row count), which determines how many trees each group trains.
_TREE_ROWS_PER_GROUP = 60_000
# About 15,000 joined daily rows in Parquet, before replication across groups.
_STORED_BYTES_PER_TASK = 1 << 20


def per_symbol_signals(
    split_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Predict every row of a chronological split using fully grown trees fitted only on its symbol's training rows.

    Each group trains a subset of one symbol's trees. Symbols with long histories are replicated across
    several groups, and Spark sums their votes. Each tree's random state depends only on the seed and
    the tree index, so results are independent of the grouping, other symbols and input order.
    The partition count scales with input size, so adding symbols increases task count rather than task size.
    """
    seed = settings.seed
    feature_count = len(settings.features)
    passthrough_columns = [*BAR_KEY, "split_name", "barrier_label"]
    vote_columns = [f"votes_{index}" for index in range(len(SIGNALS))]

    def compute_votes(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, first_tree, tree_count, train_rows = (part.as_py() for part in key)
        group = group.sort_by("trade_date")
        features = (
            group["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, feature_count)
        )
        stddevs = features[:train_rows].std(axis=0)
        scaled = (features - features[:train_rows].mean(axis=0)) / np.where(
            stddevs > 0, stddevs, 1.0
        )
        labels = group["barrier_label"][:train_rows].to_numpy().astype(np.int64) - SELL
        votes = trees.forest_votes(
            scaled, labels, seed, range(first_tree, first_tree + tree_count)
        )
        return pa.table(
            [*group.select(passthrough_columns).columns, *votes.T.copy()],
            names=passthrough_columns + vote_columns,
        )

    trees_per_group = F.col("trees_per_group")
    first_tree = F.col("first_tree")
    group_key = ["symbol", "first_tree", "tree_count", "train_rows"]
    replicated = (
        split_df.select(
            *passthrough_columns,
            feature_array(settings.features).alias("features"),
            F.count_if(is_train()).over(BY_SYMBOL.whole).alias("train_rows"),
            F.ceil(_TREE_ROWS_PER_GROUP / F.count("*").over(BY_SYMBOL.whole)).alias(
                "trees_per_group"
            ),
        )
        .filter(F.col("train_rows") > 0)
        .withColumn(
            "first_tree",
            F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1), trees_per_group)),
        )
        .withColumn("tree_count", F.least(trees_per_group, settings.trees - first_tree))
    )
    output_schema = ", ".join(
        [
            split_df.select(passthrough_columns).schema.toNullable().toDDL(),
            *[f"{name} bigint" for name in vote_columns],
        ]
    )
    vote_totals = F.array([F.sum(name) for name in vote_columns])
    predicted_signal = (
        F.array_position(vote_totals, F.array_max(vote_totals)) - 1 + SELL
    ).cast("int")
    return (
        repartition_by_size(
            replicated, *group_key, bytes_per_task=_STORED_BYTES_PER_TASK
        )
        .groupBy(group_key)
        .applyInArrow(compute_votes, output_schema)
        .groupBy(passthrough_columns)
        .agg(predicted_signal.alias("predicted_signal"))
    )


def accuracy_by_symbol(signals: DataFrame) -> DataFrame:
    """Return the test row count and test accuracy for each symbol."""
    is_correct = (F.col("predicted_signal") == F.col("barrier_label")).cast("int")
    return (
        signals.filter(~is_train())
        .groupBy("symbol")
        .agg(F.count("*").alias("test_rows"), F.avg(is_correct).alias("test_accuracy"))
    )
