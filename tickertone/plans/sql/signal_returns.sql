-- Each signal that has a bar, with the log return to the next row of its series.
WITH priced AS (
    SELECT symbol, model_name, trade_date, predicted_signal,
        lead(close_price) OVER (PARTITION BY symbol, model_name ORDER BY trade_date) / nullif(close_price, 0) AS ratio
    FROM valid_signals JOIN distinct_bars USING (symbol, trade_date)
    QUALIFY count(*) OVER (PARTITION BY symbol, model_name) >= 2
)
SELECT * EXCLUDE (ratio), CASE WHEN ratio > 0 THEN ln(ratio) WHEN ratio = 0 THEN '-inf'::DOUBLE ELSE 0 END AS returns
FROM priced
