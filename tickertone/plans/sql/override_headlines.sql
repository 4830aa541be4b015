WITH latest AS (
    SELECT * FROM scored_articles QUALIFY row_number() OVER (PARTITION BY symbol, article_id ORDER BY fetched_at DESC) = 1
)
SELECT symbol, publish_date,
    (row_number() OVER (PARTITION BY symbol, publish_date ORDER BY comment_count DESC NULLS LAST, article_id))::INTEGER AS place,
    sentiment_score, article_id, title, comment_count
FROM latest JOIN daily_sentiment USING (symbol, publish_date)
WHERE sentiment_score > 20 AND sentiment_label = 'positive' OR sentiment_score < -20 AND sentiment_label = 'negative'
QUALIFY place <= 3
