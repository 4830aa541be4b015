WITH islands AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY symbol, model_name ORDER BY trade_date) AS next_date,
        row_number() OVER (PARTITION BY symbol, model_name ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, model_name, predicted_signal ORDER BY trade_date) AS island
    FROM backtest_ledger
), running AS (
    SELECT *, exp(sum(strategy_returns) OVER spell) - 1 AS so_far
    FROM islands WHERE predicted_signal <> 0
    WINDOW spell AS (PARTITION BY symbol, model_name, predicted_signal, island ORDER BY trade_date)
)
SELECT symbol, model_name, min(trade_date) AS entry_date, if(predicted_signal = 1, 'long', 'short') AS side,
    last(next_date ORDER BY trade_date) AS exit_date, count(*) AS days_held,
    CASE WHEN bool_and(isfinite(returns)) THEN exp(sum(strategy_returns)) - 1 END AS gross_return,
    CASE WHEN bool_and(isfinite(returns)) THEN min(so_far) END AS worst_return
FROM running
GROUP BY symbol, model_name, predicted_signal, island
