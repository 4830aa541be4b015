SELECT symbol, publish_date, label_distribution FROM daily_sentiment_labels
