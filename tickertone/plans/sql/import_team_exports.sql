WITH decoded AS (
    SELECT *, list_transform(['positive', 'negative', 'neutral'], lambda label: CASE WHEN label_distribution IS NOT NULL
        THEN try_cast(coalesce(regexp_extract_all(label_distribution, '[''"]' || label || '[''"] *: *(\d+)', 1)[-1], '0') AS BIGINT)
        END) AS counts
    FROM checked_exports
    WHERE NOT list_bool_or(map_values(breaks))
)
SELECT symbol, publish_date, existing_news = 'True' AS existing_news, sentiment_score,
    CASE WHEN article_count = floor(article_count) THEN try_cast(article_count AS BIGINT) END AS article_count,
    CASE WHEN total_comments = floor(total_comments) THEN try_cast(total_comments AS BIGINT) END AS total_comments,
    counts[1] AS positive_count, counts[2] AS negative_count, counts[3] AS neutral_count
FROM decoded
