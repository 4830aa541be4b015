SELECT symbol, publish_date, voted_label FROM daily_sentiment_labels
