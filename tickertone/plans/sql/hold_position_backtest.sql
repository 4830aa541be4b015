SELECT symbol, variant AS model_name, trading_days, invested_days, signal_changes AS position_changes,
    final_return, final_return_tc, sharpe_ratio, max_drawdown, win_rate
FROM summary_of(held_positions)
