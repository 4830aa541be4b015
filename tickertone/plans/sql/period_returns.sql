SELECT symbol, model_name, strftime(trade_date, '%Y-%m')[1:characters] AS period_name, count(*) AS trading_days,
    sum(trades)::BIGINT AS signal_changes,
    nullif(exp(sum(strategy_returns)), 'nan'::DOUBLE) - 1 AS gross_return,
    nullif(exp(sum(strategy_returns_tc)), 'nan'::DOUBLE) - 1 AS net_return,
    nullif(exp(sum(returns)), 'nan'::DOUBLE) - 1 AS buy_and_hold_return
FROM backtest_ledger, unnest([4, 7]) lengths(characters)
GROUP BY ALL
