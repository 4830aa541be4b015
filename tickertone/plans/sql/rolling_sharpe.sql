SELECT symbol, model_name, trade_date,
    CASE WHEN min(strategy_returns) OVER recent < max(strategy_returns) OVER recent
            AND bool_and(isfinite(strategy_returns)) OVER recent
        THEN sqrt(252) * avg(strategy_returns - (pow(1.02, 1 / 252) - 1)) OVER recent
            / stddev_samp(strategy_returns) FILTER (isfinite(strategy_returns)) OVER recent END AS sharpe_63,
    coalesce(avg((strategy_returns > 0)::INTEGER) FILTER (strategy_returns <> 0) OVER recent, 0) AS win_rate_63
FROM backtest_ledger
WINDOW recent AS (PARTITION BY symbol, model_name ORDER BY trade_date ROWS 62 PRECEDING)
QUALIFY count(*) OVER recent = 63
