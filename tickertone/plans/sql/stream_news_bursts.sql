WITH gaps AS (
    SELECT *, published_utc - lag(published_utc) OVER (PARTITION BY symbol ORDER BY published_utc) AS gap
    FROM scored_articles WHERE published_utc IS NOT NULL AND sentiment_label IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE) OVER (PARTITION BY symbol ORDER BY published_utc) AS burst FROM gaps
)
SELECT symbol, min(published_utc) AS burst_start, max(published_utc) AS burst_end, count(*) AS article_count,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count
FROM numbered
GROUP BY symbol, burst
HAVING count(*) >= 3
