WITH both_models AS (
    SELECT symbol, publish_date, old.sentiment_label <> new.sentiment_label AS is_relabelled, unnest([
        {'is_new': false, 'p': old.positive, 'n': old.negative, 'u': old.neutral},
        {'is_new': true, 'p': new.positive, 'n': new.negative, 'u': new.neutral}
    ], recursive := true)
    FROM scored_articles AS old LEFT JOIN title_scores_of(news_articles) AS new USING (title)
    WHERE publish_date IS NOT NULL
), days AS (
    SELECT symbol, publish_date, is_new, count(*) AS articles, count(*) FILTER (is_relabelled) AS relabelled,
        [round_even(part / (sum(p) + sum(n) + sum(u)) * 1000, 0) / 1000 FOR part IN [sum(p), sum(n), sum(u)]] AS shares
    FROM both_models WHERE p IS NOT NULL GROUP BY symbol, publish_date, is_new
), scored AS (
    SELECT *, round_even((shares[1] - shares[2]) * (1 - shares[3]) * 100 * 10, 0) / 10 + 0 AS score FROM days
)
SELECT symbol, publish_date,
    coalesce(max(articles) FILTER (NOT is_new), 0) AS old_count, coalesce(max(articles) FILTER (is_new), 0) AS new_count,
    max(relabelled) AS relabelled_count,
    coalesce(max(score) FILTER (NOT is_new), 0) AS old_score, coalesce(max(score) FILTER (is_new), 0) AS new_score,
    (old_score > 20)::INTEGER - (old_score < -20)::INTEGER AS old_override,
    (new_score > 20)::INTEGER - (new_score < -20)::INTEGER AS new_override
FROM scored
GROUP BY symbol, publish_date
