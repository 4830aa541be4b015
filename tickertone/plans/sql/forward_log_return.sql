SELECT symbol, trade_date, close_price, forward_log_return FROM daily_returns
