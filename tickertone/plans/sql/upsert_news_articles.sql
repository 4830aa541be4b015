WITH candidates AS (
    SELECT * FROM news_articles
    UNION ALL BY NAME
    SELECT * FROM page_articles WHERE article_id IS NOT NULL AND published BETWEEN 1415862000 AND 1731481200
)
SELECT symbol, article_id, published_at, title, comment_count, author_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    CASE WHEN page_id IS NULL THEN 'kept' WHEN bool_or(page_id IS NULL) OVER article THEN 'updated' ELSE 'inserted' END
        AS change_kind
FROM candidates
WINDOW article AS (PARTITION BY symbol, article_id)
QUALIFY row_number() OVER (article ORDER BY fetched_at DESC, page_id DESC NULLS LAST, item_index DESC) = 1
