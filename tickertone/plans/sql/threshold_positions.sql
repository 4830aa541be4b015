-- The signals at each threshold, overridden by a table of scores.
SELECT symbol, trade_date, returns, {'model_name': model_name, 'threshold': threshold} AS variant,
    signal.predicted_signal AS base_signal,
    CASE WHEN sentiment_score < -threshold THEN -1 WHEN sentiment_score > threshold THEN 1
        ELSE signal.predicted_signal END AS predicted_signal
FROM signal_returns signal LEFT JOIN $source USING (symbol, trade_date),
    unnest([5, 10, 20, 40, 80, 90, 100]) thresholds(threshold)
