SELECT symbol, article_id, positive, negative, neutral FROM scored_articles
