SELECT symbol, model_name, trade_date, strategy_returns_tc, accum_strategy_returns_tc FROM backtest_ledger
