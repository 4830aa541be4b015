"""Convert article logits to probabilities and aggregate articles into daily sentiment.

Daily aggregates are additive sums. Map-side aggregation prevents shuffle skew, even if one symbol
has a third of all articles, and the sums can be stored and updated incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import sentiment as expressions
from tickertone.functions.dates import iso_instant, written_date
from tickertone.functions.numeric import round_half_even, sum_or_zero
from tickertone.functions.sentiment import CLASSES, DAILY_TIE_ORDER
from tickertone.operators.versions import with_previous
from tickertone.sources.schemas import NEWS_DAY_KEY

SCORE_COLUMNS = (
    "article_count",
    "total_comments",
    "prob_positive",
    "prob_negative",
    "prob_neutral",
    "sentiment_score",
)
DESCRIPTION_COLUMNS = (
    "voted_label",
    "label_distribution",
    "majority_label",
    "sentiment_interpretation",
)


def with_probabilities(articles: DataFrame) -> DataFrame:
    """Add class probabilities and ``sentiment_label`` from ``logits``. Invalid logits produce nulls."""
    raw_logits = F.col("logits")
    logit_cols = [f"_{name}_logit" for name in CLASSES]
    logit_struct = F.struct(
        [F.get(raw_logits, index).alias(name) for index, name in enumerate(logit_cols)]
    )
    logits = [F.col(name) for name in logit_cols]
    output_cols = dict(zip(CLASSES, expressions.softmax(logits), strict=True))
    output_cols["sentiment_label"] = expressions.top_label(
        dict(zip(CLASSES, logits, strict=True))
    )
    # Catalyst never inlines a generator's output. Without this barrier, a downstream filter on the label would
    # duplicate the validation a dozen times and make the generated code too large for the JVM to compile.
    validated_logits = F.inline_outer(
        F.when(expressions.is_valid_logits(raw_logits), F.array(logit_struct))
    )
    return (
        articles.select("*", validated_logits)
        .withColumns(output_cols)
        .drop(*logit_cols)
    )


def with_publish_date(articles: DataFrame) -> DataFrame:
    """Add ``publish_date``, the date part of ``published_at`` without time zone conversion."""
    return articles.withColumn("publish_date", written_date(F.col("published_at")))


def with_publish_timestamp(articles: DataFrame) -> DataFrame:
    """Add ``published_utc``, the timestamp parsed from ``published_at`` if it includes a UTC offset."""
    return articles.withColumn("published_utc", iso_instant(F.col("published_at")))


def filter_dated_articles(articles: DataFrame) -> DataFrame:
    """Add ``publish_date`` and drop articles where it is null."""
    return with_publish_date(articles).filter(F.col("publish_date").isNotNull())


def filter_timestamped_articles(scored_df: DataFrame) -> DataFrame:
    """Add ``published_utc`` and keep articles that have both a timestamp and a sentiment label."""
    return with_publish_timestamp(scored_df).filter(
        F.col("published_utc").isNotNull() & has_sentiment()
    )


def has_sentiment() -> Column:
    """Return a predicate matching scored articles that have probabilities and a label."""
    return F.col("sentiment_label").isNotNull()


def probability_sums() -> list[Column]:
    """Return aggregate expressions for ``article_count`` and the probability sum of each class."""
    return [
        F.count("sentiment_label").alias("article_count"),
        *[F.sum(name).alias(f"{name}_sum") for name in CLASSES],
    ]


def merged_probability_sums() -> list[Column]:
    """Return aggregate expressions that merge partial ``probability_sums`` results."""
    return [
        F.sum(name).alias(name)
        for name in ("article_count", *(f"{name}_sum" for name in CLASSES))
    ]


def mean_sentiment_score() -> Column:
    """Compute the unrounded score from the mean probabilities in a ``probability_sums`` row."""
    count = F.col("article_count")
    return expressions.tone_score(
        *[F.try_divide(F.col(f"{name}_sum"), count) for name in CLASSES]
    )


def label_counts() -> list[Column]:
    """Return aggregate expressions that count scored articles per label."""
    label = F.col("sentiment_label")
    return [F.count_if(label == name).alias(f"{name}_count") for name in CLASSES]


def daily_totals(scored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a batch or stream into additive totals per symbol and publish date. Duplicates are counted."""
    return (
        filter_dated_articles(scored_df.filter(has_sentiment()))
        .groupBy(NEWS_DAY_KEY)
        .agg(
            *probability_sums(),
            sum_or_zero(F.col("comment_count")).alias("total_comments"),
            *label_counts(),
            *extra_aggs,
        )
    )


def merge_daily_totals(totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Add the matching ``previous_totals`` to ``totals``, returning only the keys in ``totals``."""
    sum_cols = [name for name in totals.columns if name not in NEWS_DAY_KEY]
    merged_cols = [
        (F.col(name) + F.coalesce(F.col(f"previous.{name}"), F.lit(0))).alias(name)
        for name in sum_cols
    ]
    return with_previous(totals, previous_totals, NEWS_DAY_KEY, sum_cols).select(
        *NEWS_DAY_KEY, *merged_cols
    )


def daily_totals_delta(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the change in ``daily_totals`` when the scored articles in ``old_df`` are replaced by ``new_df``."""
    new_totals = daily_totals(new_df)
    old_totals = daily_totals(old_df)
    sum_cols = [name for name in new_totals.columns if name not in NEWS_DAY_KEY]
    signed_totals = new_totals.union(
        old_totals.withColumns({name: -F.col(name) for name in sum_cols})
    )
    return signed_totals.groupBy(NEWS_DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def with_daily_probabilities(totals: DataFrame) -> DataFrame:
    """Add the normalized daily probability of each class, rounded to three decimal places."""
    positive, negative, neutral = class_sums = [
        F.col(f"{name}_sum") for name in CLASSES
    ]
    total_mass = positive + negative + neutral
    probabilities = [
        round_half_even(F.try_divide(class_sum, total_mass), 3)
        for class_sum in class_sums
    ]
    return totals.withColumns(
        {
            f"prob_{name}": prob
            for name, prob in zip(CLASSES, probabilities, strict=True)
        }
    )


def with_daily_score(totals: DataFrame) -> DataFrame:
    """Add the rounded probabilities and the ``sentiment_score`` derived from them, rounded to one decimal place."""
    score = expressions.tone_score(*[F.col(f"prob_{name}") for name in CLASSES])
    return with_daily_probabilities(totals).withColumn(
        "sentiment_score", round_half_even(score, 1)
    )


def with_daily_description(daily_df: DataFrame) -> DataFrame:
    """Add each day's voted label, label distribution, most probable label and score interpretation."""
    counts = {name: F.col(f"{name}_count") for name in CLASSES}
    return daily_df.withColumns(
        {
            "voted_label": expressions.voted_label(counts),
            "label_distribution": expressions.label_distribution(counts),
            "majority_label": expressions.top_label(
                {name: F.col(f"prob_{name}") for name in DAILY_TIE_ORDER}
            ),
            "sentiment_interpretation": expressions.describe_score(
                F.col("sentiment_score")
            ),
        }
    )


def daily_sentiment(scored_df: DataFrame) -> DataFrame:
    """Compute counts, class probabilities and the sentiment score per symbol and calendar day with news."""
    return with_daily_score(daily_totals(scored_df)).select(
        *NEWS_DAY_KEY, *SCORE_COLUMNS
    )


def daily_sentiment_with_description(scored_df: DataFrame) -> DataFrame:
    """Compute ``daily_sentiment`` with the description columns included."""
    daily_df = with_daily_description(with_daily_score(daily_totals(scored_df)))
    return daily_df.select(*NEWS_DAY_KEY, *SCORE_COLUMNS, *DESCRIPTION_COLUMNS)


def key_by_trade_date(sentiment_df: DataFrame) -> DataFrame:
    """Rename ``publish_date`` to ``trade_date`` to match the join key of price bars."""
    return sentiment_df.withColumnRenamed("publish_date", "trade_date")
