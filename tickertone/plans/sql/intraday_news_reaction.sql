WITH earliest AS (
    SELECT * FROM scored_articles QUALIFY row_number() OVER (PARTITION BY symbol, article_id ORDER BY fetched_at) = 1
), probes AS (
    SELECT symbol, article_id, published_utc, sentiment_label, delay, published_utc + to_minutes(delay) AS asked_at
    FROM earliest, unnest([0, 5, 30, 60]) delays(delay)
    WHERE published_utc IS NOT NULL
)
SELECT probes.symbol, article_id, published_utc, sentiment_label, max(close_price) FILTER (delay = 0) AS base_price,
    max(close_price) FILTER (delay = 5) / base_price - 1 AS return_5m,
    max(close_price) FILTER (delay = 30) / base_price - 1 AS return_30m,
    max(close_price) FILTER (delay = 60) / base_price - 1 AS return_60m
FROM probes ASOF JOIN intraday_quotes bar ON bar.symbol = probes.symbol AND asked_at >= bar_end
WHERE bar_end > asked_at - INTERVAL 15 MINUTE
GROUP BY probes.symbol, article_id, published_utc, sentiment_label
HAVING base_price IS NOT NULL
