-- The metrics of each series of a table of positions.
SELECT symbol, variant, count(*) AS trading_days,
    count(*) FILTER (predicted_signal <> 0) AS invested_days,
    sum(trades)::BIGINT AS signal_changes,
    last(accum_strategy_returns ORDER BY trade_date) - 1 AS final_return,
    last(accum_strategy_returns_tc ORDER BY trade_date) - 1 AS final_return_tc,
    last(accum_buy_and_hold ORDER BY trade_date) - 1 AS buy_and_hold_return,
    nullif(final_return_tc - buy_and_hold_return, 'nan'::DOUBLE) AS outperformance,
    CASE WHEN min(strategy_returns) < max(strategy_returns) AND bool_and(isfinite(strategy_returns))
        THEN sqrt(252) * avg(strategy_returns - (pow(1.02, 1 / 252) - 1))
            / stddev_samp(strategy_returns) FILTER (isfinite(strategy_returns)) END AS sharpe_ratio,
    min(drawdown) AS max_drawdown,
    count(*) FILTER (strategy_returns > 0) AS winning_trades,
    count(*) FILTER (strategy_returns < 0) AS losing_trades,
    winning_trades + losing_trades AS total_trades,
    if(total_trades = 0, 0, winning_trades / total_trades) AS win_rate,
    if(losing_trades = 0, 'inf'::DOUBLE, winning_trades / losing_trades) AS win_loss_ratio
FROM ledger_of($source)
GROUP BY symbol, variant
