SELECT symbol, variant AS threshold, trading_days, invested_days, final_return, final_return_tc, buy_and_hold_return,
    sharpe_ratio, max_drawdown, win_rate
FROM summary_of(sentiment_positions)
