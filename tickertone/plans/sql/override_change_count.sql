SELECT symbol, model_name, count(*) FILTER (was_changed) AS changed_signals FROM sentiment_override GROUP BY ALL
