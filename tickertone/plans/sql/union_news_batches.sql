SELECT 'store' AS batch_name, article_id, symbol, published_at, title, comment_count, author_id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM news_articles
UNION ALL BY NAME
SELECT 'pages' AS batch_name, article_id, symbol, published_at, title, comment_count, author_id, page_id, is_locked
FROM news_collection_job
