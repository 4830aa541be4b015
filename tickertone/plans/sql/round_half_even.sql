SELECT symbol, article_id, round_even(COLUMNS(['positive', 'negative', 'neutral']) * 1000, 0) / 1000 FROM scored_articles
