SELECT symbol, publish_date, sentiment_interpretation FROM daily_sentiment_labels
