WITH paired AS (
    SELECT symbol, sentiment_score, unnest(range(-5, 6)) AS row_offset, unnest(range(n - 5, n + 6)) AS n
    FROM daily_scores JOIN numbered_returns USING (symbol, trade_date)
)
SELECT symbol, row_offset::INTEGER AS row_offset, count(*) AS pairs,
    CASE WHEN count(*) >= 3 AND count(DISTINCT sentiment_score) > 1 AND count(DISTINCT simple_return) > 1
        THEN corr(sentiment_score, simple_return) END AS correlation
FROM paired JOIN numbered_returns USING (symbol, n)
WHERE simple_return IS NOT NULL
GROUP BY symbol, row_offset
