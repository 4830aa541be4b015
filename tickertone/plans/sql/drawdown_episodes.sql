WITH marked AS (
    SELECT *, lead(trade_date) OVER days AS next_date,
        max(trade_date) FILTER (drawdown IS NULL OR drawdown >= -1e-9) OVER days AS last_peak
    FROM backtest_ledger
    WINDOW days AS (PARTITION BY symbol, model_name ORDER BY trade_date)
), under AS (
    SELECT *, min(drawdown) OVER (PARTITION BY symbol, model_name, last_peak) AS depth FROM marked WHERE drawdown < -1e-9
)
SELECT symbol, model_name, min(trade_date) AS start_date, count(*) AS days_under, depth,
    min(trade_date) FILTER (drawdown - depth <= 1e-9) AS trough_date, last(next_date ORDER BY trade_date) AS recovery_date
FROM under
GROUP BY symbol, model_name, last_peak, depth
