SELECT symbol, trade_date, sma_20, sma_50 FROM technical_indicators
