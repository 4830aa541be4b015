"""Individual steps of the five pipeline stages, each runnable on its own to inspect an intermediate result.

Spark's column pruning skips unneeded computation, so a step is cheaper to run than its full stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import numeric
from tickertone.functions.sentiment import CLASSES
from tickertone.models import splits, text_models, validation
from tickertone.models.features import FEATURES, Scaler, feature_value
from tickertone.operators import (
    alignment,
    backtest,
    exponential,
    indicators,
    labels,
    sentiment,
    series,
    signals,
)
from tickertone.operators.labels import STANDARD_BARRIERS
from tickertone.operators.series import BY_MODEL
from tickertone.operators.signals import REPORT_THRESHOLD
from tickertone.plans import inputs
from tickertone.sources import news_pages
from tickertone.sources.csv_tables import store_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import (
    ARTICLE_KEY,
    BAR_KEY,
    COLLECTED_ARTICLES,
    HEADLINES,
    NEWS_DAY_KEY,
    SIGNAL_KEY,
)
from tickertone.sources.tables import conform_to_schema, load
from tickertone.sources.workspace import create_scratch_folder


def _select_moving_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return indicators.with_moving_indicators(inputs.closes(spark, data_dir)).select(
        *BAR_KEY, *columns
    )


def _select_daily_sentiment(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return sentiment.daily_sentiment_with_description(
        inputs.scored_articles(spark, data_dir)
    ).select(*NEWS_DAY_KEY, *columns)


def _aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignment.align_days(
        inputs.closes(spark, data_dir), inputs.news_days(spark, data_dir)
    )


def _select_ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.ledger(spark, data_dir).select(*SIGNAL_KEY, *columns)


def _select_metrics(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return backtest.summarize(inputs.ledger(spark, data_dir)).select(
        *BY_MODEL.keys, *columns
    )


def scan_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the raw daily bars, replacing non-finite prices with nulls."""
    return inputs.bars(spark, data_dir)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bars that are missing the volume or any of the five prices."""
    return labels.drop_incomplete(inputs.bars(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's original and forward-filled close."""
    return series.with_filled_close(inputs.closes(spark, data_dir))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple return since the previous bar."""
    return series.with_simple_return(inputs.closes(spark, data_dir)).select(
        *BAR_KEY, "simple_return"
    )


def forward_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and one-bar forward log return."""
    return series.with_forward_return(inputs.closes(spark, data_dir))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar and 50-bar simple moving averages of the close."""
    return _select_moving_indicators(spark, data_dir, "sma_20", "sma_50")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the close at span 20."""
    return exponential.with_ema(inputs.closes(spark, data_dir)).select(
        *BAR_KEY, "ema_20"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling sample standard deviation of the close."""
    return _select_moving_indicators(spark, data_dir, "volatility_20")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an RSI variant based on the drift-to-volatility ratio of the last 14 returns."""
    return _select_moving_indicators(spark, data_dir, "rsi")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum as the close minus the close 10 bars earlier."""
    return _select_moving_indicators(spark, data_dir, "momentum_10")


def triple_barrier_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triple-barrier labels with volatility-scaled barriers, dropping unlabelled bars."""
    return (
        labels.with_barrier_label(inputs.closes(spark, data_dir))
        .select(*BAR_KEY, "barrier_label")
        .dropna()
    )


def triple_barrier_fixed(
    spark: SparkSession, data_dir: str, width: float = 0.05
) -> DataFrame:
    """Compute triple-barrier labels with fixed barriers, dropping unlabelled bars."""
    barriers = replace(STANDARD_BARRIERS, upper=width, lower=-width)
    return (
        labels.with_barrier_label(inputs.closes(spark, data_dir), barriers)
        .select(*BAR_KEY, "barrier_label")
        .dropna()
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the bars to their barrier labels."""
    return labels.attach_labels(
        inputs.bars(spark, data_dir), triple_barrier_volatility(spark, data_dir), "left"
    )


def scan_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles from valid pages and keep those published within the collection period."""
    articles = news_pages.unpack_pages(load(spark, data_dir, "news_pages"))
    return news_pages.published_between(articles).select(COLLECTED_ARTICLES.names)


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every documented article field from valid pages into columns."""
    return news_pages.all_article_fields(load(spark, data_dir, "news_pages"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the collected articles to the headline schema, dropping columns not used for scoring."""
    return conform_to_schema(scan_news_pages(spark, data_dir), HEADLINES)


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's class probabilities and label with the word-weight model."""
    model = text_models.WordWeightModel(load(spark, data_dir, "word_weights"))
    scored = text_models.score_headlines(load(spark, data_dir, "news_articles"), model)
    return scored.select(*ARTICLE_KEY, *CLASSES, "sentiment_label")


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each article's stored logits to class probabilities."""
    return inputs.scored_articles(spark, data_dir).select(*ARTICLE_KEY, *CLASSES)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each article's probabilities half to even at three decimal places, as for the daily probabilities."""
    rounded = {name: numeric.round_half_even(F.col(name), 3) for name in CLASSES}
    return softmax_scores(spark, data_dir).withColumns(rounded)


def article_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's most probable class based on its stored logits."""
    return inputs.scored_articles(spark, data_dir).select(
        *ARTICLE_KEY, "sentiment_label"
    )


def publish_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publish time and its date part, without time zone conversion."""
    articles = sentiment.with_publish_date(load(spark, data_dir, "news_articles"))
    return articles.select(*ARTICLE_KEY, "published_at", "publish_date")


def daily_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and comments per symbol and day."""
    return _select_daily_sentiment(spark, data_dir, "article_count", "total_comments")


def daily_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities per symbol and day."""
    return _select_daily_sentiment(
        spark, data_dir, "prob_positive", "prob_negative", "prob_neutral"
    )


def voted_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent article label per symbol and day, reporting ties explicitly."""
    return _select_daily_sentiment(spark, data_dir, "voted_label")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article label counts per symbol and day."""
    return _select_daily_sentiment(spark, data_dir, "label_distribution")


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable class per symbol and day."""
    return _select_daily_sentiment(spark, data_dir, "majority_label")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment score, from -100 to 100, per symbol and day."""
    return _select_daily_sentiment(spark, data_dir, "sentiment_score")


def sentiment_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text description of the sentiment score per symbol and day."""
    return _select_daily_sentiment(spark, data_dir, "sentiment_interpretation")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sentiment table to CSV and return the stored rows."""
    return store_csv(
        inputs.news_days(spark, data_dir),
        join_path(create_scratch_folder(spark, "export"), "daily_sentiment"),
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trade date for each symbol."""
    return alignment.date_bounds(load(spark, data_dir, "price_bars"), "trade_date")


def clip_to_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with a bar or news within the overlap of each symbol's price and news date ranges."""
    return alignment.clip_to_overlap(_aligned_closes(spark, data_dir)).select(
        *BAR_KEY, "has_bar", "existing_news"
    )


def join_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join closes to daily sentiment for each symbol and trading day in the overlapping date range."""
    joined_df = alignment.joined_days(_aligned_closes(spark, data_dir))
    return joined_df.select(
        *BAR_KEY,
        "close_price",
        "existing_news",
        "article_count",
        "sentiment_score",
        "day_type",
    )


def news_existence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each trading day in the overlapping date range had news."""
    return join_daily_sentiment(spark, data_dir).select(*BAR_KEY, "existing_news")


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trading day in the overlapping date range by whether it had news."""
    return join_daily_sentiment(spark, data_dir).select(*BAR_KEY, "day_type")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with zero for trading days in the overlapping date range."""
    return join_daily_sentiment(spark, data_dir).fillna(0)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target and the 16 unscaled features from the joined daily table."""
    features = [feature_value(name).alias(name) for name in FEATURES]
    return inputs.joined_days(spark, data_dir).select(
        *BAR_KEY, "barrier_label", *features
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the training set and return each feature's mean and standard deviation."""
    train_df = splits.chronological_split(inputs.joined_days(spark, data_dir)).filter(
        splits.is_train()
    )
    return Scaler.fit(train_df).to_table(spark)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest on the training set and return each tree's depth and size."""
    model, _ = validation.fit_on_earlier_days(inputs.joined_days(spark, data_dir))
    return model.tree_sizes(spark)


def predict_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's predicted signal and the true label for every test row."""
    model, test_df = validation.fit_on_earlier_days(inputs.joined_days(spark, data_dir))
    return model.predict(test_df).select(*BAR_KEY, "barrier_label", "predicted_signal")


def override_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals changed by the sentiment override per symbol and model."""
    scored = signals.with_sentiment_score(
        inputs.model_signals(spark, data_dir), inputs.news_days(spark, data_dir)
    )
    counts = signals.override_counts(
        scored, [(-REPORT_THRESHOLD, REPORT_THRESHOLD)], BY_MODEL.keys
    )
    return counts.select(*BY_MODEL.keys, "changed_signals")


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal with its market and strategy log returns."""
    return _select_ledger(
        spark, data_dir, "predicted_signal", "returns", "strategy_returns"
    )


def trade_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the signals that incur a transaction cost."""
    return _select_ledger(spark, data_dir, "predicted_signal", "trades")


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy-and-hold and strategy equity curves before transaction costs."""
    return _select_ledger(
        spark, data_dir, "accum_buy_and_hold", "accum_strategy_returns"
    )


def net_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily log return and equity after transaction costs."""
    return _select_ledger(
        spark, data_dir, "strategy_returns_tc", "accum_strategy_returns_tc"
    )


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily drawdown from its running peak."""
    return _select_ledger(spark, data_dir, "drawdown")


def final_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's total return before and after transaction costs, and the buy-and-hold return."""
    return _select_metrics(
        spark, data_dir, "final_return", "final_return_tc", "buy_and_hold_return"
    )


def win_loss_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's winning and losing day counts, win rate and win/loss ratio."""
    return _select_metrics(
        spark,
        data_dir,
        "winning_trades",
        "losing_trades",
        "total_trades",
        "win_rate",
        "win_loss_ratio",
    )


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's annualised Sharpe ratio."""
    return _select_metrics(spark, data_dir, "sharpe_ratio")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's maximum drawdown."""
    return _select_metrics(spark, data_dir, "max_drawdown")
