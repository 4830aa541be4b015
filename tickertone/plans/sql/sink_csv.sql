SELECT * FROM daily_sentiment
