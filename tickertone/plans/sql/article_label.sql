SELECT symbol, article_id, sentiment_label FROM scored_articles
