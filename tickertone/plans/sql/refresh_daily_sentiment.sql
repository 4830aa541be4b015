WITH earlier AS (
    SELECT symbol, publish_date, count(*) AS previous_count,
        list_transform([sum(positive), sum(negative), sum(neutral)],
            lambda part: round_even(part / (sum(positive) + sum(negative) + sum(neutral)) * 1000, 0) / 1000) AS shares
    FROM scored_articles
    WHERE sentiment_label IS NOT NULL AND epoch(fetched_at) < 1731481200
    GROUP BY symbol, publish_date
)
SELECT symbol, publish_date, article_count, total_comments, sentiment_score, previous_count,
    round_even((shares[1] - shares[2]) * (1 - shares[3]) * 100 * 10, 0) / 10 + 0 AS previous_score,
    CASE WHEN previous_count IS NULL THEN 'inserted' WHEN article_count > previous_count THEN 'updated' ELSE 'unchanged' END
        AS change_kind
FROM daily_sentiment LEFT JOIN earlier USING (symbol, publish_date)
