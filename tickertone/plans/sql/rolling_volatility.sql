SELECT symbol, trade_date, volatility_20 FROM technical_indicators
