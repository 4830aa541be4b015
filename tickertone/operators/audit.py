"""Data quality rules for joined price and sentiment tables, whether ours or another team's export."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import nan_to_null, to_exact_long
from tickertone.functions.sentiment import CLASSES, NEWS_DAY, NO_NEWS_DAY
from tickertone.functions.text import is_label_counts, extract_label_count
from tickertone.sources.schemas import BOOLEAN, DOUBLE, TEAM_EXPORTS, TEXT

REQUIRED_COLUMNS = tuple(name for name in TEAM_EXPORTS.names if name != "symbol")
PROBABILITY_TOLERANCE = 0.01


class AuditError(RuntimeError):
    """Raised when a joined table violates at least one data quality rule."""


def _normalize_column(df: DataFrame, name: str) -> Column:
    """Normalize a column for validation: null if missing or NaN, and booleans as ``"True"`` or ``"False"``."""
    expected_type = TEAM_EXPORTS[name].dataType
    if name not in df.columns:
        return F.lit(None).cast(expected_type)
    value = F.col(name)
    if df.schema[name].dataType == BOOLEAN:
        return F.when(value, "True").when(~value, "False")
    cast_value = value.try_cast(expected_type)
    return nan_to_null(cast_value) if expected_type == DOUBLE else cast_value


def _is_unparseable(df: DataFrame, *names: str) -> Column:
    """Check whether any of the given columns holds a non-blank string that cannot be parsed as a number."""
    string_columns = [
        F.col(name)
        for name in names
        if name in df.columns and df.schema[name].dataType == TEXT
    ]
    return reduce(
        or_,
        [
            (F.trim(column) != "") & column.try_cast(DOUBLE).isNull()
            for column in string_columns
        ],
        F.lit(False),
    )


def row_rules(df: DataFrame) -> dict[str, Column]:
    """Map each row-level rule name to a predicate that is true for rows that violate it.

    An unparseable value violates the rule that depends on it.
    """
    score, news_flag, day_type = (
        _normalize_column(df, name)
        for name in ("sentiment_score", "existing_news", "day_type")
    )
    probability_names = ("prob_neutral", "prob_positive", "prob_negative")
    probabilities = [_normalize_column(df, name) for name in probability_names]
    neutral, positive, negative = (
        F.coalesce(value, F.lit(0.0)) for value in probabilities
    )
    has_invalid_sum = (
        F.abs(neutral + positive + negative - 1.0) >= PROBABILITY_TOLERANCE
    )
    return {
        "score_range": (F.abs(score) > 100) | _is_unparseable(df, "sentiment_score"),
        "news_flag": news_flag.isNull() | ~news_flag.isin("True", "False"),
        "day_type": day_type.isNull() | ~day_type.isin(NEWS_DAY, NO_NEWS_DAY),
        "publish_date": _normalize_column(df, "publish_date").isNull(),
        "article_count": (_normalize_column(df, "article_count") < 0)
        | _is_unparseable(df, "article_count"),
        "probabilities": (F.coalesce(*probabilities).isNotNull() & has_invalid_sum)
        | _is_unparseable(df, *probability_names),
        "label_distribution": ~is_label_counts(
            _normalize_column(df, "label_distribution")
        ),
        "no_news_score": (news_flag == "False") & ~score.eqNullSafe(0.0),
    }


def audit(df: DataFrame) -> DataFrame:
    """Count the violations of all nine rules in one pass.

    The ``columns`` rule counts missing required columns; the other rules treat a missing column
    as null. If there is no ``publish_date`` column, ``trade_date`` is used instead.
    """
    if "publish_date" not in df.columns:
        df = df.withColumnRenamed("trade_date", "publish_date")
    missing_column_count = sum(name not in df.columns for name in REQUIRED_COLUMNS)
    counts = {"columns": F.lit(missing_column_count).cast("bigint")}
    counts.update(
        {name: F.count_if(is_violation) for name, is_violation in row_rules(df).items()}
    )
    violations = F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))
    return (
        df.agg(violations.alias("by_rule"))
        .select(F.explode("by_rule").alias("rule_name", "violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def require_passed(report: DataFrame) -> None:
    """Raise ``AuditError`` if any rule in the audit report failed."""
    failures = [
        f"{rule.rule_name} ({rule.violations})"
        for rule in report.collect()
        if not rule.passed
    ]
    if failures:
        raise AuditError(f"the joined table breaks these rules: {', '.join(failures)}")


def with_broken_rules(df: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the comma-separated names of the rules that a row violates, empty if none."""
    violated_rules = [
        F.when(is_violation, name) for name, is_violation in row_rules(df).items()
    ]
    return df.withColumn("broken_rules", F.concat_ws(",", *violated_rules))


def decode_exports(exports: DataFrame) -> DataFrame:
    """Cast validated export rows to their target types and extract the label counts into columns."""
    distribution = F.col("label_distribution")
    return exports.select(
        "symbol",
        "publish_date",
        (F.col("existing_news") == "True").alias("existing_news"),
        nan_to_null(F.col("sentiment_score")).alias("sentiment_score"),
        *[
            to_exact_long(F.col(name)).alias(name)
            for name in ("article_count", "total_comments")
        ],
        *[
            extract_label_count(distribution, name).alias(f"{name}_count")
            for name in CLASSES
        ],
    )
