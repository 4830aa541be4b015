SELECT symbol, trade_date,
    CASE WHEN high IS NULL THEN NULL WHEN high >= 0.05 THEN 1 WHEN low <= -0.05 THEN -1 ELSE 0 END AS label_both_fixed,
    CASE WHEN high + barrier IS NULL THEN NULL WHEN high >= 0.05 THEN 1 WHEN low <= -barrier THEN -1 ELSE 0 END
        AS label_upper_fixed,
    CASE WHEN high + barrier IS NULL THEN NULL WHEN high >= barrier THEN 1 WHEN low <= -0.05 THEN -1 ELSE 0 END
        AS label_lower_fixed
FROM volatility_barrier_labels
LEFT JOIN (SELECT * FROM return_paths WHERE horizon = 10) USING (symbol, trade_date)
