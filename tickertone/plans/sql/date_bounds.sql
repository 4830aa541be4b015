SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM price_bars GROUP BY symbol
