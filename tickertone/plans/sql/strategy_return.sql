SELECT symbol, model_name, trade_date, predicted_signal, returns, strategy_returns FROM backtest_ledger
