WITH ranked AS (
    SELECT trade_date, exp(forward_log_return) - 1 AS gain, count(*) OVER (PARTITION BY trade_date) AS symbols,
        row_number() OVER (PARTITION BY trade_date ORDER BY sentiment_score, symbol) AS place
    FROM daily_scores JOIN daily_returns USING (symbol, trade_date)
    WHERE isfinite(forward_log_return)
), legs AS (
    SELECT trade_date, symbols, avg(gain) FILTER (place > symbols - symbols // 3) AS top_return,
        avg(gain) FILTER (place <= symbols // 3) AS bottom_return, top_return - bottom_return AS spread
    FROM ranked WHERE symbols >= 3 GROUP BY trade_date, symbols
)
SELECT *, sum(spread) OVER (ORDER BY trade_date) AS cumulative_spread FROM legs
