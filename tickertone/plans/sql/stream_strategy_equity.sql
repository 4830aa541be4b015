SELECT symbol, model_name, count(*) OVER series AS trading_days, (sum(trades) OVER series)::BIGINT AS signal_changes,
    trade_date AS last_date, predicted_signal AS last_signal, accum_strategy_returns AS gross_equity,
    accum_strategy_returns_tc AS net_equity, drawdown, min(drawdown) OVER series AS max_drawdown
FROM backtest_ledger
WINDOW series AS (PARTITION BY symbol, model_name)
QUALIFY trade_date = max(trade_date) OVER series
