"""Evaluate signals against barrier labels. All metrics derive from a 3x3 confusion matrix per key, built in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import ratio_or_zero
from tickertone.functions.trading import SIGNALS

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``signals`` by ``barrier_label`` and ``predicted_signal``, including zero-count cells."""
    actual = F.col("barrier_label")
    predicted = F.col("predicted_signal")
    cells = list(product(SIGNALS, SIGNALS))
    counts = F.array(
        *[
            F.count_if((actual == label) & (predicted == signal))
            for label, signal in cells
        ]
    )
    labels, signals = (
        F.lit(list(axis_values)) for axis_values in zip(*cells, strict=True)
    )
    return (
        df.filter(actual.isNotNull())
        .groupBy(*keys)
        .agg(counts.alias("counts"))
        .select(
            *keys,
            F.inline(F.arrays_zip(labels, signals, "counts")).alias(
                "barrier_label", "predicted_signal", "signals"
            ),
        )
    )


def class_counts(matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``support``, ``predicted_rows`` and ``correct_rows`` per ``barrier_label`` of a confusion matrix."""
    actual = F.col("barrier_label")
    predicted = F.col("predicted_signal")
    count = F.col("signals")
    as_prediction = F.col("as_prediction")
    return (
        matrix.select(
            "*",
            F.posexplode(F.array(actual, predicted)).alias(
                "as_prediction", "signal_class"
            ),
        )
        .groupBy(*keys, "signal_class")
        .agg(
            F.sum(count * (1 - as_prediction)).alias("support"),
            F.sum(count * as_prediction).alias("predicted_rows"),
            F.sum(F.when(actual == predicted, count * as_prediction)).alias(
                "correct_rows"
            ),
        )
        .withColumnRenamed("signal_class", "barrier_label")
    )


def classification_report(matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per observed class, plus accuracy and macro and weighted averages."""
    label, support, predicted, correct = map(
        F.col, ("barrier_label", "support", "predicted_rows", "correct_rows")
    )
    scores = [
        ratio_or_zero(correct, predicted),
        ratio_or_zero(correct, support),
        ratio_or_zero(correct * 2, predicted + support),
    ]

    def build_report_row(
        name: Column, values: Sequence[Column], row_count: Column
    ) -> Column:
        score_fields = [
            value.alias(column)
            for value, column in zip(values, SCORE_COLUMNS, strict=True)
        ]
        return F.struct(
            name.alias("report_line"), *score_fields, row_count.alias("support")
        )

    total_support = F.sum(support)
    summary_rows = F.array(
        build_report_row(
            F.lit("accuracy"),
            [F.sum(correct) / total_support] * len(scores),
            total_support,
        ),
        build_report_row(
            F.lit("macro avg"), [F.avg(score) for score in scores], total_support
        ),
        build_report_row(
            F.lit("weighted avg"),
            [F.sum(score * support) / total_support for score in scores],
            total_support,
        ),
    )
    class_rows = F.collect_list(build_report_row(label.cast("string"), scores, support))
    return (
        class_counts(matrix, keys)
        .filter(support + predicted > 0)
        .groupBy(*keys)
        .agg(F.concat(class_rows, summary_rows).alias("lines"))
        .select(*keys, F.inline("lines"))
    )
