SELECT symbol, date_trunc('hour', published_utc) - to_hours(age) AS window_start, count(*) AS article_count,
    (avg(positive) - avg(negative)) * (1 - avg(neutral)) * 100 AS window_score, if(window_score > 0, 'buy', 'sell') AS side
FROM scored_articles, range(6) ages(age)
WHERE published_utc IS NOT NULL AND sentiment_label IS NOT NULL
GROUP BY symbol, window_start
HAVING article_count >= 3 AND abs(window_score) > 20
