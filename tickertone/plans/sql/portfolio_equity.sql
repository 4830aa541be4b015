WITH days AS (
    SELECT model_name, trade_date, count(*) AS symbols, count(*) FILTER (predicted_signal = 1) AS longs,
        count(*) FILTER (predicted_signal = -1) AS shorts, avg(exp(strategy_returns_tc) - 1) AS portfolio_return,
        avg(exp(returns) - 1) AS market_return
    FROM backtest_ledger WHERE isfinite(returns) GROUP BY ALL
), compounded AS (
    SELECT * EXCLUDE (market_return), product(1 + portfolio_return) OVER so_far AS equity,
        product(1 + market_return) OVER so_far AS benchmark_equity
    FROM days
    WINDOW so_far AS (PARTITION BY model_name ORDER BY trade_date)
)
SELECT *, equity / max(equity) OVER (PARTITION BY model_name ORDER BY trade_date) - 1 AS drawdown FROM compounded
