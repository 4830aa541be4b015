SELECT symbol, model_name, trade_date, if(predicted_signal = 1, 'buy', 'sell') AS side,
    if(predicted_signal = 1, low_price * 0.99, high_price * 1.01) AS marker_price
FROM valid_signals JOIN distinct_bars USING (symbol, trade_date)
WHERE predicted_signal <> 0
