"""Feature definitions and standardisation for the signal model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.numeric import finite_or_null, has_multiple_values
from tickertone.sources.schemas import (
    BAR_VALUES,
    DOUBLE,
    INDICATOR_COLUMNS,
    INT,
    LONG,
    TEXT,
    schema,
)
from tickertone.sources.tables import create_local_dataframe

PRICE_FEATURES = (*BAR_VALUES, *INDICATOR_COLUMNS)
NEWS_FEATURES = ("existing_news", "total_comments", "article_count", "sentiment_score")
FEATURES = (*PRICE_FEATURES, *NEWS_FEATURES)

SCALING = schema(
    position=INT, feature_name=TEXT, mean=DOUBLE, deviation=DOUBLE, train_rows=LONG
)


def feature_value(name: str) -> Column:
    """Cast a feature to double. Booleans become 1 or 0, and null or non-finite values become 0."""
    return F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(0.0))


def feature_array(names: Sequence[str]) -> Column:
    """Build an array with the ``feature_value`` of each named feature, in order."""
    # Plain expressions use Spark's codegen, whereas a lambda would be interpreted for every element.
    return F.array([feature_value(name) for name in names])


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation of a training set. Both are None if the set is empty."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]
    train_rows: int

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Compute all feature statistics in one pass. Constant features get a standard deviation of exactly 0."""
        value = F.col("value")
        unpivoted = train.select(
            F.posexplode(feature_array(features)).alias("position", "value")
        )
        stats = unpivoted.groupBy("position").agg(
            F.avg(value),
            F.when(has_multiple_values(value), F.stddev_pop(value)).otherwise(0.0),
            F.count("*"),
        )
        rows = sorted(stats.collect()) or [
            (position, None, None, 0) for position in range(len(features))
        ]
        _, means, stddevs, counts = zip(*rows, strict=True)
        return cls(tuple(features), means, stddevs, counts[0])

    @classmethod
    def from_table(cls, scaling: DataFrame) -> Scaler:
        """Restore a scaler from the output of ``to_table``."""
        _, features, means, stddevs, counts = zip(
            *sorted(scaling.select(SCALING.names).collect()), strict=True
        )
        return cls(features, means, stddevs, counts[0])

    def rounded(self) -> Scaler:
        """Return a copy rounded to eight significant digits to remove floating-point noise from summation order."""
        means, stddevs = (
            tuple(float(f"{x:.8g}") for x in stats)
            for stats in (self.means, self.deviations)
        )
        return replace(self, means=means, deviations=stddevs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its position in the model's input."""
        stats = zip(self.features, self.means, self.deviations, strict=True)
        return create_local_dataframe(
            spark,
            [(position, *row, self.train_rows) for position, row in enumerate(stats)],
            SCALING,
        )

    def z_array(self) -> Column:
        """Return an array of z-scores in feature order. Constant features are centred but not scaled."""
        stats = zip(self.features, self.means, self.deviations, strict=True)
        return F.array(
            [
                (feature_value(name) - mean) / (stddev or 1.0)
                for name, mean, stddev in stats
            ]
        )

    def transform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns`` and the standardised features, named ``z_<feature>``."""
        z_scores = [
            F.col("_scores")[index].alias(f"z_{name}")
            for index, name in enumerate(self.features)
        ]
        return df.withColumn("_scores", self.z_array()).select(
            *passthrough_columns, *z_scores
        )
