SELECT DISTINCT symbol, model_name, trade_date, predicted_signal FROM model_signals WHERE predicted_signal IN (-1, 0, 1)
