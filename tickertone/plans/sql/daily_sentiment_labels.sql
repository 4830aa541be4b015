WITH votes AS (
    SELECT symbol, publish_date, sentiment_label, count(*) AS votes,
        count(*) = max(count(*)) OVER (PARTITION BY symbol, publish_date) AS leads
    FROM scored_articles
    WHERE sentiment_label IS NOT NULL
    GROUP BY symbol, publish_date, sentiment_label
), tallies AS (
    SELECT symbol, publish_date,
        if(count(*) FILTER (leads) > 1, 'tie:', '')
            || string_agg(sentiment_label, ',' ORDER BY sentiment_label) FILTER (leads) AS voted_label,
        '{' || string_agg('"' || sentiment_label || '":' || votes, ',' ORDER BY sentiment_label) || '}'
            AS label_distribution
    FROM votes
    GROUP BY symbol, publish_date
)
SELECT symbol, publish_date, voted_label, label_distribution,
    CASE WHEN prob_neutral >= greatest(prob_positive, prob_negative) THEN 'neutral'
        WHEN prob_positive >= prob_negative THEN 'positive' ELSE 'negative' END AS majority_label,
    CASE sentiment_score WHEN 0 THEN '100% Neutral' WHEN 100 THEN '100% Positive' WHEN -100 THEN '100% Negative'
        ELSE printf('%.1f%% %s, %.1f%% Neutral', abs(sentiment_score),
            if(sentiment_score > 0, 'Positive', 'Negative'), 100 - abs(sentiment_score)) END AS sentiment_interpretation
FROM daily_sentiment JOIN tallies USING (symbol, publish_date)
