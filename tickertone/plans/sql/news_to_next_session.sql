WITH closes AS (
    SELECT symbol, trade_date, epoch_us(timezone('America/New_York', trade_date + INTERVAL 16 HOUR)) AS closes_at
    FROM distinct_bars
), timed AS (
    SELECT *, epoch_us(published_utc) AS published FROM scored_articles
    WHERE published_utc IS NOT NULL AND sentiment_label IS NOT NULL
)
SELECT timed.symbol, trade_date, count(*) AS article_count,
    count(*) FILTER (published < epoch_us(timezone('America/New_York', trade_date::TIMESTAMP))) AS carried_count,
    (avg(positive) - avg(negative)) * (1 - avg(neutral)) * 100 AS session_score
FROM timed ASOF JOIN closes ON timed.symbol = closes.symbol AND published < closes_at
WHERE (closes_at - published) / 1e6 <= 168 * 3600
GROUP BY ALL
