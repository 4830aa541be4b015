WITH dated AS (
    SELECT symbol, publish_date FROM scored_articles WHERE publish_date IS NOT NULL
), bounds AS (
    SELECT *,
        CASE WHEN first_bar <= last_news AND first_news <= last_bar THEN greatest(first_bar, first_news) END AS overlap_start,
        CASE WHEN first_bar <= last_news AND first_news <= last_bar THEN least(last_bar, last_news) END AS overlap_end
    FROM (SELECT symbol, min(trade_date) AS first_bar, max(trade_date) AS last_bar FROM price_bars GROUP BY symbol)
    FULL JOIN (SELECT symbol, min(publish_date) AS first_news, max(publish_date) AS last_news FROM dated GROUP BY symbol)
        USING (symbol)
)
SELECT *,
    (SELECT count(*) FROM distinct_bars WHERE symbol = bounds.symbol AND trade_date BETWEEN overlap_start AND overlap_end)
        AS bars_kept,
    (SELECT count(*) FROM dated WHERE symbol = bounds.symbol AND publish_date BETWEEN overlap_start AND overlap_end)
        AS articles_kept
FROM bounds
