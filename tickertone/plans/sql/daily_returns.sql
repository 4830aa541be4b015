WITH filled AS (
    SELECT symbol, trade_date, close_price,
        last_value(close_price IGNORE NULLS) OVER days AS filled_close,
        lead(close_price) OVER days / nullif(close_price, 0) AS ratio
    FROM distinct_bars
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close_price, filled_close,
    filled_close / nullif(lag(filled_close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS simple_return,
    CASE WHEN ratio > 0 THEN ln(ratio) WHEN ratio = 0 THEN '-inf'::DOUBLE ELSE 0 END AS forward_log_return
FROM filled
