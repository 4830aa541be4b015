SELECT symbol, model_name, trade_date, predicted_signal, trades FROM backtest_ledger
