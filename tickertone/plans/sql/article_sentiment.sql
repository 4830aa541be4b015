SELECT article_id, symbol, make_timestamp(epoch_us(fetched_at)) AS fetched_at, publish_date, published_utc,
    positive, negative, neutral, sentiment_label
FROM scored_articles
