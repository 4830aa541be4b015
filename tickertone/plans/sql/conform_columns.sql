SELECT article_id, symbol, published_at, title, comment_count FROM news_collection_job
