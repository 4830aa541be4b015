SELECT *, model_name AS variant FROM signal_returns
