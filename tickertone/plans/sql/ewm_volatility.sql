-- The definition taken literally: every row weighs every earlier return.
WITH weighted AS (
    SELECT bar.symbol, bar.trade_date, span, past.simple_return AS r, pow(1 - 2 / (span + 1), bar.n - past.n) AS w
    FROM numbered_returns bar
    JOIN numbered_returns past ON past.symbol = bar.symbol AND past.n <= bar.n AND isfinite(past.simple_return),
        unnest([20, 100]) spans(span)
), means AS (
    SELECT symbol, trade_date, span, sum(w * r) / sum(w) AS m FROM weighted GROUP BY ALL HAVING count(*) >= 2
), deviations AS (
    SELECT symbol, trade_date, span, sqrt(sum(w * (r - m) * (r - m)) * sum(w) / (sum(w) * sum(w) - sum(w * w))) AS vol
    FROM weighted JOIN means USING (symbol, trade_date, span)
    GROUP BY ALL
)
SELECT symbol, trade_date, max(vol) FILTER (span = 20) AS vol_span_20, max(vol) FILTER (span = 100) AS vol_span_100
FROM distinct_bars LEFT JOIN deviations USING (symbol, trade_date)
GROUP BY ALL
