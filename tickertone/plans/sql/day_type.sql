SELECT symbol, trade_date, day_type FROM join_daily_sentiment
