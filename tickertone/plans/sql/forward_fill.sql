SELECT symbol, trade_date, close_price, filled_close FROM daily_returns
