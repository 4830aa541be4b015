SELECT symbol, variant.model_name, variant.sell AS lower_threshold, variant.buy AS upper_threshold,
    * EXCLUDE (symbol, variant, invested_days)
FROM summary_of(uneven_positions)
