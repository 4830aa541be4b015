"""Schemas for the landed inputs and the intermediate tables passed between pipeline stages."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LOGITS = ArrayType(DOUBLE)
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PRICE_COLUMNS = ("adj_close", "close_price", "high_price", "low_price", "open_price")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
INDICATOR_COLUMNS = (
    "sma_20",
    "sma_50",
    "ema_20",
    "volatility_20",
    "rsi",
    "momentum_10",
)

BAR_KEY = ["symbol", "trade_date"]
NEWS_DAY_KEY = ["symbol", "publish_date"]
ARTICLE_KEY = ["symbol", "article_id"]
SIGNAL_KEY = ["symbol", "model_name", "trade_date"]

PRICE_BARS = schema(
    symbol=TEXT, trade_date=DATE, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG
)
BAR_REVISIONS = schema(schema(revision_id=LONG), PRICE_BARS, fetched_at=TIMESTAMP)
BAR_LINES = schema(line_id=LONG, symbol=TEXT, fetched_at=TIMESTAMP, csv_line=TEXT)
INTRADAY_BARS = schema(
    symbol=TEXT,
    bar_start=TIMESTAMP,
    close_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    open_price=DOUBLE,
    volume=LONG,
)
HEADLINES = schema(
    article_id=LONG, symbol=TEXT, published_at=TEXT, title=TEXT, comment_count=LONG
)
NEWS_ARTICLES = schema(HEADLINES, author_id=LONG, logits=LOGITS, fetched_at=TIMESTAMP)
NEWS_PAGES = schema(
    page_id=LONG,
    fetch_id=LONG,
    request_symbol=TEXT,
    page_number=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=TEXT,
)
HEADLINE_LABELS = schema(article_id=LONG, title=TEXT, human_label=TEXT)
WORD_WEIGHTS = schema(
    word=TEXT, positive_weight=DOUBLE, negative_weight=DOUBLE, neutral_weight=DOUBLE
)
MODEL_SIGNALS = schema(
    symbol=TEXT, model_name=TEXT, trade_date=DATE, predicted_signal=INT
)
TEAM_EXPORTS = schema(
    symbol=TEXT,
    publish_date=DATE,
    existing_news=TEXT,
    prob_neutral=DOUBLE,
    prob_positive=DOUBLE,
    prob_negative=DOUBLE,
    total_comments=DOUBLE,
    voted_label=TEXT,
    article_count=DOUBLE,
    label_distribution=TEXT,
    majority_label=TEXT,
    sentiment_score=DOUBLE,
    day_type=TEXT,
)

LANDED_TABLES = {
    "price_bars": PRICE_BARS,
    "bar_revisions": BAR_REVISIONS,
    "bar_lines": BAR_LINES,
    "intraday_bars": INTRADAY_BARS,
    "news_articles": NEWS_ARTICLES,
    "news_pages": NEWS_PAGES,
    "headline_labels": HEADLINE_LABELS,
    "word_weights": WORD_WEIGHTS,
    "model_signals": MODEL_SIGNALS,
    "team_exports": TEAM_EXPORTS,
}

LABELLED_BARS = schema(
    PRICE_BARS, barrier_label=INT, **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE)
)
COLLECTED_ARTICLES = schema(
    page_id=LONG,
    item_index=INT,
    symbol=TEXT,
    article_id=LONG,
    author_id=LONG,
    published_at=TEXT,
    title=TEXT,
    comment_count=LONG,
    is_locked=BOOLEAN,
    secondary_tickers=TEXT,
)
REJECTED_NEWS = schema(
    page_id=LONG,
    item_index=INT,
    symbol=TEXT,
    http_status=INT,
    reason=TEXT,
    raw_text=TEXT,
)
SCORED_ARTICLES = schema(
    HEADLINES, positive=DOUBLE, negative=DOUBLE, neutral=DOUBLE, sentiment_label=TEXT
)
JOINED_DAYS = schema(
    LABELLED_BARS,
    existing_news=BOOLEAN,
    prob_neutral=DOUBLE,
    prob_positive=DOUBLE,
    prob_negative=DOUBLE,
    total_comments=LONG,
    voted_label=TEXT,
    article_count=LONG,
    label_distribution=TEXT,
    majority_label=TEXT,
    sentiment_score=DOUBLE,
    sentiment_interpretation=TEXT,
    day_type=TEXT,
)
