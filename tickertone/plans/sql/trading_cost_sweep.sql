WITH moves AS (
    SELECT *, abs(predicted_signal - lag(predicted_signal) OVER (PARTITION BY symbol, model_name ORDER BY trade_date)) AS step
    FROM backtest_ledger
), totals AS (
    SELECT symbol, model_name, cost_bps, flip_charge, sum(if(step = 2, flip_charge, trades))::BIGINT AS charged_trades,
        CASE WHEN isfinite(sum(strategy_returns)) THEN sum(strategy_returns) END AS gross
    FROM moves, unnest([0, 5, 10, 20, 50]) costs(cost_bps), unnest([1, 2]) charges(flip_charge)
    GROUP BY ALL
)
SELECT * EXCLUDE (gross), exp(gross - charged_trades * cost_bps / 10000) - 1 AS final_return_tc,
    10000 * gross / charged_trades AS break_even_bps
FROM totals
