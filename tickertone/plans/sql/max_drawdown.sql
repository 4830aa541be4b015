SELECT symbol, model_name, max_drawdown FROM backtest_summary
