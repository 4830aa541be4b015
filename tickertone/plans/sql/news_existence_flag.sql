SELECT symbol, trade_date, existing_news FROM join_daily_sentiment
