WITH bounds AS (
    SELECT symbol, greatest(bars.first_day, news.first_day) AS first_day, least(bars.last_day, news.last_day) AS last_day
    FROM (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM distinct_bars GROUP BY symbol) bars
    JOIN (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM daily_scores GROUP BY symbol) news
        USING (symbol)
), days AS (
    SELECT symbol, trade_date, bar.symbol IS NOT NULL AS has_bar, article_count IS NOT NULL AS existing_news
    FROM distinct_bars bar FULL JOIN daily_scores USING (symbol, trade_date)
)
SELECT days.* FROM days JOIN bounds USING (symbol) WHERE trade_date BETWEEN first_day AND last_day
