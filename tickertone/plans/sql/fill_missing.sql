SELECT * REPLACE (coalesce(close_price, 0) AS close_price, coalesce(article_count, 0) AS article_count)
FROM join_daily_sentiment
