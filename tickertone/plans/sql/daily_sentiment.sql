WITH sums AS (
    SELECT symbol, publish_date, count(*) AS article_count, coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
        sum(positive) AS p, sum(negative) AS n, sum(neutral) AS u
    FROM scored_articles
    WHERE publish_date IS NOT NULL AND sentiment_label IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, publish_date, article_count, total_comments,
    round_even(p / (p + n + u) * 1000, 0) / 1000 AS prob_positive,
    round_even(n / (p + n + u) * 1000, 0) / 1000 AS prob_negative,
    round_even(u / (p + n + u) * 1000, 0) / 1000 AS prob_neutral,
    round_even((prob_positive - prob_negative) * (1 - prob_neutral) * 100 * 10, 0) / 10 + 0 AS sentiment_score
FROM sums
