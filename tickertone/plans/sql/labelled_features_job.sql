SELECT *
FROM (
    SELECT bar.*, barrier_label, sma_20, sma_50, ema_20, volatility_20, rsi, momentum_10
    FROM distinct_bars bar
    JOIN volatility_barrier_labels USING (symbol, trade_date)
    JOIN technical_indicators USING (symbol, trade_date)
)
WHERE COLUMNS(*) IS NOT NULL
