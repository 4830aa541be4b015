WITH bounds AS (
    SELECT symbol, min(publish_date) AS first_news, max(publish_date) AS last_news FROM daily_sentiment GROUP BY symbol
), news AS (
    SELECT *, publish_date AS trade_date FROM daily_sentiment JOIN daily_sentiment_labels USING (symbol, publish_date)
)
SELECT bar.*, article_count IS NOT NULL AS existing_news, prob_neutral, prob_positive, prob_negative, total_comments,
    voted_label, article_count, label_distribution, majority_label, coalesce(sentiment_score, 0) AS sentiment_score,
    sentiment_interpretation, if(existing_news, 'News Day', 'No News Day') AS day_type
FROM labelled_features_job bar JOIN bounds USING (symbol) LEFT JOIN news USING (symbol, trade_date)
WHERE trade_date BETWEEN first_news AND last_news
