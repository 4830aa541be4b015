SELECT symbol, trade_date, ema_20 FROM technical_indicators
