SELECT symbol, article_id, positive, negative, neutral, sentiment_label FROM headline_scoring_job
