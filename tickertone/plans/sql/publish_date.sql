SELECT symbol, article_id, published_at, publish_date FROM scored_articles
