SELECT symbol, publish_date, sentiment_score FROM daily_sentiment
