-- The distinct five-minute bars with a positive close, by the time at which they end.
SELECT DISTINCT symbol, make_timestamp(epoch_us(bar_start))::DATE AS trade_date,
    make_timestamp(epoch_us(bar_start)) + INTERVAL 5 MINUTE AS bar_end, close_price
FROM intraday_bars
WHERE isfinite(close_price) AND close_price > 0
