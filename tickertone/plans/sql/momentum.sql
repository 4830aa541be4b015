SELECT symbol, trade_date, momentum_10 FROM technical_indicators
