-- One row per landed bar, with non-finite prices as nulls.
SELECT DISTINCT
    symbol, trade_date,
    CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    volume
FROM price_bars
