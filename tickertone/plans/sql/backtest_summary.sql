SELECT * EXCLUDE (invested_days, signal_changes) RENAME (variant AS model_name) FROM summary_of(model_positions)
