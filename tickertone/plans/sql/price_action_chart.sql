SELECT symbol, model_name, trade_date, open_price, high_price, low_price, close_price, sma_20, sma_50, volume,
    if(close_price < open_price, 'red', 'green') AS direction, side, marker_price
FROM valid_signals
JOIN distinct_bars USING (symbol, trade_date)
JOIN technical_indicators USING (symbol, trade_date)
LEFT JOIN signal_markers USING (symbol, model_name, trade_date)
