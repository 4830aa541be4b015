SELECT symbol, model_name, trade_date, drawdown FROM backtest_ledger
