SELECT symbol, trade_date, returns, {'model_name': model_name, 'sell': sell, 'buy': buy} AS variant,
    CASE WHEN sentiment_score < sell THEN -1 WHEN sentiment_score > buy THEN 1 ELSE signal.predicted_signal END
        AS predicted_signal
FROM signal_returns signal LEFT JOIN daily_scores USING (symbol, trade_date),
    unnest([-10, -20, -100]) lowers(sell), unnest([10, 20, 100]) uppers(buy)
