SELECT * EXCLUDE (variant) FROM ledger_of(model_positions)
