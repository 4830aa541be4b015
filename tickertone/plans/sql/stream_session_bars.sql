SELECT symbol, make_timestamp(epoch_us(bar_start))::DATE AS trade_date, count(*) AS bars,
    first(open_price ORDER BY bar_start) FILTER (isfinite(open_price)) AS open_price,
    max(high_price) FILTER (isfinite(high_price)) AS high_price,
    min(low_price) FILTER (isfinite(low_price)) AS low_price,
    last(close_price ORDER BY bar_start) FILTER (isfinite(close_price)) AS close_price,
    sum(volume)::BIGINT AS volume
FROM (SELECT DISTINCT * FROM intraday_bars)
GROUP BY ALL
