SELECT symbol, model_name, sharpe_ratio FROM backtest_summary
