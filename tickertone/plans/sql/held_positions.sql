SELECT * REPLACE (
    coalesce(last_value(nullif(predicted_signal, 0) IGNORE NULLS) OVER (PARTITION BY symbol, variant ORDER BY trade_date), 0)
        AS predicted_signal
)
FROM model_positions
