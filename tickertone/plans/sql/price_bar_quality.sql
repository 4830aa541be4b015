WITH totals AS (
    SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(*) FILTER (adj_close + close_price + high_price + low_price + open_price + volume IS NULL) AS incomplete_bars,
        count(*) FILTER (close_price <= 0) AS nonpositive_closes,
        count(*) FILTER (high_price < low_price) AS inverted_ranges
    FROM distinct_bars
    GROUP BY symbol
), islands AS (
    SELECT symbol, close_price, n - row_number() OVER (PARTITION BY symbol, close_price ORDER BY n) AS island
    FROM numbered_returns
), runs AS (
    SELECT symbol, count(close_price) AS flat_run FROM islands GROUP BY symbol, close_price, island
)
SELECT symbol, bars, first_date, last_date,
    (SELECT count(*) FROM price_bars WHERE symbol = totals.symbol) - bars AS repeated_rows,
    incomplete_bars, nonpositive_closes, inverted_ranges,
    (SELECT count(DISTINCT trade_date) FROM price_bars WHERE trade_date BETWEEN first_date AND last_date) - bars
        AS missing_days,
    (SELECT max(flat_run) FROM runs WHERE symbol = totals.symbol) AS longest_flat_run
FROM totals
