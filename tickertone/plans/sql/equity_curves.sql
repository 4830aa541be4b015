SELECT symbol, model_name, trade_date, accum_buy_and_hold, accum_strategy_returns FROM backtest_ledger
