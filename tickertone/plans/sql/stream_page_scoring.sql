SELECT symbol, article_id, page_id, published_at, title, comment_count, positive, negative, neutral, sentiment_label
FROM page_articles LEFT JOIN title_scores_of(page_articles) USING (title)
WHERE article_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, article_id ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
