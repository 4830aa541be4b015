SELECT symbol, trade_date, label_both_fixed AS barrier_label FROM fixed_barrier_labels WHERE barrier_label IS NOT NULL
