SELECT symbol, trade_date, session_score AS sentiment_score FROM news_to_next_session
