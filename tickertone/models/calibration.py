"""Temperature scaling of a text model's logits (Guo et al., *On Calibration of Modern Neural Networks*, 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CLASSES, top_label, is_valid_logits
from tickertone.sources.schemas import DOUBLE, LONG, schema
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import cached

CALIBRATION = schema(
    examples=LONG,
    temperature=DOUBLE,
    loss_before=DOUBLE,
    loss_after=DOUBLE,
    accuracy=DOUBLE,
)

_TOLERANCE = 1e-11
_MAX_PASSES = 100


class _LossEvaluation(NamedTuple):
    """The mean log loss and its first two derivatives at one inverse temperature (``sharpness``)."""

    sharpness: float
    loss: float
    slope: float
    curvature: float


def _prepare_examples(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Join logits to labels and subtract the max logit. Duplicates are aggregated into ``count`` before the join."""
    logits = {name: F.col("logits")[index] for index, name in enumerate(CLASSES)}
    human_label = F.col("human_label")
    max_logit = F.greatest(*logits.values())
    target_logit = F.coalesce(
        *[F.when(human_label == name, logit) for name, logit in logits.items()]
    )
    return (
        articles.filter(is_valid_logits(F.col("logits")))
        .groupBy("article_id", "logits")
        .count()
        .join(
            labels.filter(human_label.isin(*CLASSES)).select("article_id", human_label),
            "article_id",
        )
        .select(
            "count",
            *[(logit - max_logit).alias(name) for name, logit in logits.items()],
            (target_logit - max_logit).alias("judged"),
            (top_label(logits) == human_label).alias("is_right"),
        )
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def _evaluate_loss(
    examples: DataFrame, inverse_temps: Sequence[float]
) -> list[_LossEvaluation]:
    """Evaluate the loss at several inverse temperatures in one pass."""
    inverse_temp = F.col("sharpness")
    target_logit = F.col("judged")
    logits = [F.col(name) for name in CLASSES]
    exp_logits = [F.exp(logit * inverse_temp) for logit in logits]
    sum_exp = sum(exp_logits)
    expected_logit = (
        sum(
            exp_logit * logit
            for exp_logit, logit in zip(exp_logits, logits, strict=True)
        )
        / sum_exp
    )
    second_moment = (
        sum(
            exp_logit * logit * logit
            for exp_logit, logit in zip(exp_logits, logits, strict=True)
        )
        / sum_exp
    )
    losses = (
        examples.withColumn("sharpness", F.explode(F.lit(sorted(set(inverse_temps)))))
        .groupBy(inverse_temp)
        .agg(
            _weighted_mean(F.log(sum_exp) - target_logit * inverse_temp).alias("loss"),
            _weighted_mean(expected_logit - target_logit).alias("slope"),
            _weighted_mean(second_moment - expected_logit * expected_logit).alias(
                "curvature"
            ),
        )
    )
    loss_by_inverse_temp = {
        row.sharpness: _LossEvaluation(*row) for row in losses.collect()
    }
    return [loss_by_inverse_temp[value] for value in inverse_temps]


def _minimise(
    examples: DataFrame,
    lower: _LossEvaluation,
    initial: _LossEvaluation,
    upper: _LossEvaluation,
) -> _LossEvaluation:
    """Minimise the loss by Newton's method with a bisection fallback. The loss is convex in the inverse temperature."""
    if upper.slope <= 0:
        return upper
    if lower.slope >= 0:
        return lower
    low = lower.sharpness
    high = upper.sharpness
    current = initial
    for _ in range(_MAX_PASSES):
        low, high = (
            (current.sharpness, high) if current.slope < 0 else (low, current.sharpness)
        )
        step = (
            -current.slope / current.curvature if current.curvature > 0 else high - low
        )
        if min(abs(step), high - low) <= _TOLERANCE * current.sharpness:
            return current
        candidate = current.sharpness + step
        (current,) = _evaluate_loss(
            examples, [candidate if low < candidate < high else (low + high) / 2]
        )
    raise ArithmeticError(f"the temperature did not converge in {_MAX_PASSES} passes")


def fit_temperature(
    articles: DataFrame,
    labels: DataFrame,
    min_temp: float = 0.1,
    max_temp: float = 10.0,
) -> DataFrame:
    """Fit the temperature that minimises log loss on the human labels. Return one row, or no rows without examples."""
    if not 0 < min_temp <= 1 <= max_temp:
        raise ValueError("the range of temperatures must be positive and include 1")
    spark = articles.sparkSession
    with cached(_prepare_examples(articles, labels)) as examples:
        example_count, accuracy, min_logit = examples.agg(
            F.sum("count"),
            _weighted_mean(F.col("is_right").cast("int")),
            F.min(F.least(*CLASSES)),
        ).first()
        if not example_count:
            return create_local_dataframe(spark, [], CALIBRATION)
        lower, unscaled, upper = _evaluate_loss(
            examples, [1 / max_temp, 1.0, 1 / min_temp]
        )
        best = (
            _minimise(examples, lower, unscaled, upper) if min_logit < 0 else unscaled
        )
    result = (
        example_count,
        1 / best.sharpness,
        unscaled.loss,
        min(best.loss, unscaled.loss),
        accuracy,
    )
    return create_local_dataframe(spark, [result], CALIBRATION)


def reliability(scored: DataFrame, labels: DataFrame, bins: int = 10) -> DataFrame:
    """Compare a text model's confidence with its accuracy on human labels, per predicted label and confidence bin.

    A calibrated model has a ``mean_confidence`` close to its ``accuracy`` in every bin.
    """
    predicted_label = F.col("sentiment_label")
    confidence = F.col("confidence")
    human_label = F.col("human_label")
    bin_start = F.least(F.floor(confidence * bins), F.lit(bins - 1)) / bins
    return (
        scored.filter(predicted_label.isNotNull())
        .groupBy(
            "article_id", predicted_label, F.greatest(*CLASSES).alias("confidence")
        )
        .count()
        .join(
            labels.filter(human_label.isin(*CLASSES)).select("article_id", human_label),
            "article_id",
        )
        .groupBy(predicted_label, bin_start.alias("confidence_from"))
        .agg(
            F.sum("count").alias("examples"),
            _weighted_mean(confidence).alias("mean_confidence"),
            _weighted_mean((predicted_label == human_label).cast("int")).alias(
                "accuracy"
            ),
        )
    )
