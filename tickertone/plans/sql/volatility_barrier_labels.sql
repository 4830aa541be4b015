SELECT symbol, trade_date, filled_close, 2.5 * vol_span_20 AS barrier,
    CASE WHEN high >= barrier THEN 1 WHEN low <= -barrier THEN -1 WHEN high < barrier THEN 0 END AS barrier_label
FROM daily_returns
JOIN ewm_volatility USING (symbol, trade_date)
LEFT JOIN (SELECT * FROM return_paths WHERE horizon = 10) USING (symbol, trade_date)
