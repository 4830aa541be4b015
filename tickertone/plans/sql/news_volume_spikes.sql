WITH days AS (
    SELECT symbol, publish_date, count(DISTINCT article_id) AS articles
    FROM scored_articles WHERE publish_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, min(publish_date) OVER (PARTITION BY symbol) AS first_date, coalesce(sum(articles) OVER (
        PARTITION BY symbol ORDER BY publish_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_articles
    FROM days
)
SELECT symbol, publish_date, articles, prior_articles, 30 * articles / nullif(prior_articles, 0) AS spike_ratio
FROM compared
WHERE articles >= 5 AND 30 * articles >= 4 * prior_articles AND publish_date - first_date >= 30
