"""Feature drift metrics relative to the model's training distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import TOLERANCE, has_multiple_values
from tickertone.models.features import FEATURES, feature_array
from tickertone.models.splits import is_train
from tickertone.operators.ranking import exact_quantiles
from tickertone.sources.workspace import materialize


def _smoothed_proportions(counts: Column, row_count: Column, bins: int) -> Column:
    """Convert bin counts to proportions, adding 0.5 to each count to avoid log(0) for empty bins."""
    return F.transform(counts, lambda count: (count + 0.5) / (row_count + bins / 2))


def feature_drift(split_df: DataFrame, bins: int = 10) -> DataFrame:
    """Measure drift per feature and test quarter against the full training set of a chronological split.

    ``stability_index`` is the population stability index (PSI) over the training set's quantile bins; 0.25
    is the conventional retraining threshold. ``mean_z`` is the mean z-score, and ``outside_rows``
    counts values outside the training range. ``split_df`` is scanned multiple times.
    """
    feature_name = F.col("feature_name")
    value = F.col("value")
    row_count = F.col("test_rows")
    feature_map = F.map_from_arrays(F.lit(list(FEATURES)), feature_array(FEATURES))
    quarter = F.when(~is_train(), F.trunc("trade_date", "quarter")).alias(
        "quarter_start"
    )
    unpivoted = split_df.select(
        "split_name", quarter, F.explode(feature_map).alias("feature_name", "value")
    )
    train = unpivoted.filter(is_train())
    train_stats = train.groupBy(feature_name).agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.avg(value).alias("mean"),
        F.when(has_multiple_values(value), F.stddev_pop(value))
        .otherwise(1.0)
        .alias("scale"),
    )
    bin_edges = exact_quantiles(train, ["feature_name"], "value", bins)
    # One row per feature, so small enough to broadcast.
    profiles = F.broadcast(
        materialize(train_stats.join(bin_edges, "feature_name"), "profiles")
    )
    bin_index = F.size(F.filter("quantiles", lambda edge: value - edge > TOLERANCE))
    is_out_of_range = (F.col("lowest") - value > TOLERANCE) | (
        value - F.col("highest") > TOLERANCE
    )
    histograms = (
        unpivoted.join(profiles, "feature_name")
        .withColumn("bin", bin_index)
        .groupBy(feature_name, "quarter_start")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((value - F.col("mean")) / F.col("scale")).alias("mean_z"),
            F.count_if(is_out_of_range).alias("outside_rows"),
            F.array([F.count_if(F.col("bin") == index) for index in range(bins)]).alias(
                "counts"
            ),
        )
        .withColumn("shares", _smoothed_proportions(F.col("counts"), row_count, bins))
    )
    # The training set is the group with a null quarter_start.
    train_proportions = F.max(F.when(F.isnull("quarter_start"), F.col("shares"))).over(
        Window.partitionBy(feature_name)
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        histograms.withColumn("expected", train_proportions)
        .filter(F.col("quarter_start").isNotNull())
        .select(
            feature_name,
            "quarter_start",
            row_count,
            "mean_z",
            "outside_rows",
            psi.alias("stability_index"),
        )
    )
