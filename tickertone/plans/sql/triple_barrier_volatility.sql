SELECT symbol, trade_date, barrier_label FROM volatility_barrier_labels WHERE barrier_label IS NOT NULL
