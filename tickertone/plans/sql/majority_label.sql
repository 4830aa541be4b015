SELECT symbol, publish_date, majority_label FROM daily_sentiment_labels
