SELECT article_id, symbol, published_at, title, comment_count, author_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM news_articles
