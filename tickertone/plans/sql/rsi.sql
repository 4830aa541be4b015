SELECT symbol, trade_date, rsi FROM technical_indicators
