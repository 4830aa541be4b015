SELECT symbol, trade_date, simple_return FROM daily_returns
