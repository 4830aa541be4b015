"""Column expressions for three-class sentiment: probabilities, labels, scores and score descriptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numeric import is_finite

# Class order of a text model's logits, also used as the tie-breaking order.
CLASSES = ("positive", "negative", "neutral")
# Break ties between daily probabilities conservatively by preferring neutral.
DAILY_TIE_ORDER = ("neutral", "positive", "negative")

# Day type values in the joined table.
NEWS_DAY = "News Day"
NO_NEWS_DAY = "No News Day"


def is_valid_logits(logits: Column) -> Column:
    """Check that an array contains exactly one finite number per class. Never returns null."""
    finite_checks = [is_finite(F.get(logits, index)) for index in range(len(CLASSES))]
    return F.coalesce(
        reduce(and_, finite_checks, F.size(logits) == len(CLASSES)), F.lit(False)
    )


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities, subtracting the maximum first to prevent overflow."""
    max_logit = F.greatest(*logits)
    exponentials = [F.exp(logit - max_logit) for logit in logits]
    total = reduce(add, exponentials)
    return [exponential / total for exponential in exponentials]


def top_label(values: Mapping[str, Column]) -> Column:
    """Return the label with the largest value, or null if all values are null. Ties resolve to the first label."""
    max_value = F.greatest(*values.values())
    return F.coalesce(
        *[F.when(value == max_value, label) for label, value in values.items()]
    )


def tone_score(positive: Column, negative: Column, neutral: Column) -> Column:
    """Compute the unrounded score from -100 to 100: net positivity weighted by the non-neutral probability."""
    return (positive - negative) * (1.0 - neutral) * 100.0


def voted_label(counts: Mapping[str, Column]) -> Column:
    """The most frequent label, or the tied labels in alphabetical order, like ``tie:negative,positive``."""
    max_count = F.greatest(*counts.values())
    top_labels = F.concat_ws(
        ",", *[F.when(counts[label] == max_count, label) for label in sorted(counts)]
    )
    return F.concat(F.when(top_labels.contains(","), "tie:").otherwise(""), top_labels)


def label_distribution(counts: Mapping[str, Column]) -> Column:
    """Serialise the non-zero label counts as compact JSON with sorted keys."""
    nonzero_counts = [
        F.when(counts[label] > 0, counts[label]).alias(label)
        for label in sorted(counts)
    ]
    return F.to_json(F.struct(*nonzero_counts), {"ignoreNullFields": "true"})


def describe_score(score: Column) -> Column:
    """A one-decimal score in words, like ``15.3% Positive, 84.7% Neutral``."""
    tenths = F.rint(F.abs(score) * 10.0)
    polarity_suffix = F.when(score > 0, "% Positive").when(score < 0, "% Negative")
    polarity_pct, neutral_pct = [
        (part / 10.0).cast("string") for part in (tenths, 1000.0 - tenths)
    ]
    return (
        F.when(tenths == 0, "100% Neutral")
        .when(tenths == 1000, F.concat(F.lit("100"), polarity_suffix))
        .otherwise(
            F.concat(
                polarity_pct,
                polarity_suffix,
                F.lit(", "),
                neutral_pct,
                F.lit("% Neutral"),
            )
        )
    )


def day_type(has_news: Column) -> Column:
    """Return ``NEWS_DAY`` if the day has news, otherwise ``NO_NEWS_DAY``."""
    return F.when(has_news, NEWS_DAY).otherwise(NO_NEWS_DAY)
