SELECT symbol, model_name, final_return, final_return_tc, buy_and_hold_return FROM backtest_summary
