SELECT bar.*, barrier_label FROM distinct_bars bar JOIN volatility_barrier_labels USING (symbol, trade_date)
