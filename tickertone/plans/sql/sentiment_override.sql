SELECT symbol, model_name, trade_date, predicted_signal, coalesce(news.sentiment_score, 0) AS sentiment_score,
    CASE WHEN news.sentiment_score < -10 THEN -1 WHEN news.sentiment_score > 10 THEN 1 ELSE predicted_signal END
        AS adjusted_signal,
    adjusted_signal <> predicted_signal AS was_changed
FROM valid_signals LEFT JOIN daily_scores news USING (symbol, trade_date)
