SELECT model_name, truth AS barrier_label, predicted AS predicted_signal,
    count(*) FILTER (bar.barrier_label = truth AND signal.predicted_signal = predicted) AS signals
FROM valid_signals signal JOIN volatility_barrier_labels bar USING (symbol, trade_date),
    unnest([-1, 0, 1]) truths(truth), unnest([-1, 0, 1]) predictions(predicted)
WHERE bar.barrier_label IS NOT NULL
GROUP BY model_name, truth, predicted
