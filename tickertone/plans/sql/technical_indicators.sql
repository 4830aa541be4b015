WITH RECURSIVE observed AS MATERIALIZED (
    SELECT symbol, n, close_price, row_number() OVER days AS step, pow(19 / 21, n - lag(n) OVER days) AS w
    FROM numbered_returns
    WHERE close_price IS NOT NULL
    WINDOW days AS (PARTITION BY symbol ORDER BY n)
), averaged AS (
    SELECT symbol, n, step, close_price AS ema FROM observed WHERE step = 1
    UNION ALL
    SELECT bar.symbol, bar.n, bar.step, (w * ema + 2 / 21 * close_price) / (w + 2 / 21)
    FROM averaged JOIN observed bar ON bar.symbol = averaged.symbol AND bar.step = averaged.step + 1
), windowed AS (
    SELECT symbol, trade_date,
        CASE WHEN count(close_price) OVER last_20 = 20 THEN avg(close_price) OVER last_20 END AS sma_20,
        CASE WHEN count(close_price) OVER last_50 = 50 THEN avg(close_price) OVER last_50 END AS sma_50,
        last_value(ema IGNORE NULLS) OVER days AS ema_20,
        CASE WHEN count(close_price) OVER last_20 = 20 THEN list_stddev_samp(list(close_price) OVER last_20) END
            AS volatility_20,
        close_price - lag(close_price, 10) OVER days AS momentum_10,
        avg(simple_return) OVER last_14 AS m,
        CASE WHEN count(simple_return) OVER last_14 = 14 THEN list_stddev_samp(list(simple_return) OVER last_14) END AS s
    FROM numbered_returns LEFT JOIN averaged USING (symbol, n)
    WINDOW days AS (PARTITION BY symbol ORDER BY n),
        last_14 AS (days ROWS 13 PRECEDING), last_20 AS (days ROWS 19 PRECEDING), last_50 AS (days ROWS 49 PRECEDING)
)
SELECT symbol, trade_date, sma_20, sma_50, ema_20, volatility_20,
    CASE WHEN s = 0 AND m = 0 THEN NULL WHEN s = 0 THEN 100 WHEN m = -s THEN '-inf'::DOUBLE
        ELSE 100 - 100 / (1 + m / s) END AS rsi,
    momentum_10
FROM windowed
