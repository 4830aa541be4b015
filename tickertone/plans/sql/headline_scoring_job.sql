SELECT article_id, symbol, published_at, title, comment_count, positive, negative, neutral, sentiment_label
FROM news_articles LEFT JOIN title_scores_of(news_articles) USING (title)
