SELECT symbol, model_name, winning_trades, losing_trades, total_trades, win_rate, win_loss_ratio FROM backtest_summary
