WITH abnormal AS (
    SELECT symbol, n, simple_return - avg(simple_return) OVER (PARTITION BY trade_date) AS excess FROM numbered_returns
), around AS (
    SELECT symbol, if(sentiment_score > 0, 'positive', 'negative') AS side,
        unnest(range(-5, 11)) AS row_offset, unnest(range(n - 5, n + 11)) AS n
    FROM daily_scores JOIN numbered_returns USING (symbol, trade_date)
    WHERE abs(sentiment_score) > 40
)
SELECT side, row_offset::INTEGER AS row_offset, count(*) AS event_count, avg(excess) AS mean_abnormal_return,
    sum(avg(excess)) OVER (PARTITION BY side ORDER BY row_offset) AS cumulative_abnormal_return
FROM around JOIN abnormal USING (symbol, n)
WHERE excess IS NOT NULL
GROUP BY side, row_offset
