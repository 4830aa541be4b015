SELECT symbol, publish_date, article_count, total_comments FROM daily_sentiment
