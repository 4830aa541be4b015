WITH numbered AS (
    SELECT symbol, trade_date, bar.filled_close, barrier, barrier_label, n, series_rows
    FROM volatility_barrier_labels JOIN numbered_returns bar USING (symbol, trade_date)
), moves AS (
    SELECT entry.*, (later.n - entry.n)::INTEGER AS rows_held, later.trade_date AS exit_date,
        later.filled_close / entry.filled_close - 1 AS exit_return
    FROM numbered entry JOIN numbered later ON later.symbol = entry.symbol AND later.n BETWEEN entry.n + 1 AND entry.n + 10
    WHERE entry.filled_close > 0 AND entry.barrier > 0 AND entry.n + 10 <= entry.series_rows
)
SELECT symbol, trade_date,
    CASE WHEN exit_return >= barrier THEN 1 WHEN exit_return <= -barrier THEN -1 ELSE 0 END AS touch_label,
    rows_held, exit_date, exit_return, barrier_label
FROM moves
WHERE abs(exit_return) >= barrier OR rows_held = 10
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY rows_held) = 1
