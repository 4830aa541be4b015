SELECT DISTINCT symbol, trade_date, volume,
    CASE WHEN close_price < open_price AND NOT isnan(open_price) THEN 'red' ELSE 'green' END AS direction
FROM price_bars
