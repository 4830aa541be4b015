-- Each news day's score, keyed like a bar.
SELECT symbol, publish_date AS trade_date, article_count, sentiment_score FROM daily_sentiment
