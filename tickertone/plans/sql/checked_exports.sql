-- Every exported row with a flag per rule that it breaks.
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score,
        if(isnan(prob_neutral), NULL, prob_neutral) AS prob_neutral,
        if(isnan(prob_positive), NULL, prob_positive) AS prob_positive,
        if(isnan(prob_negative), NULL, prob_negative) AS prob_negative
    ), '(''[^'']*''|"[^"]*") *: *\d+ *' AS entry
    FROM team_exports
)
SELECT * EXCLUDE (entry), MAP {
    'score_range': sentiment_score NOT BETWEEN -100 AND 100,
    'news_flag': coalesce(existing_news NOT IN ('True', 'False'), true),
    'day_type': coalesce(day_type NOT IN ('News Day', 'No News Day'), true),
    'publish_date': publish_date IS NULL,
    'article_count': article_count < 0,
    'probabilities': coalesce(prob_neutral, prob_positive, prob_negative) IS NOT NULL
        AND abs(coalesce(prob_neutral, 0) + coalesce(prob_positive, 0) + coalesce(prob_negative, 0) - 1) >= 0.01,
    'label_distribution': NOT regexp_full_match(label_distribution, '\{ *(' || entry || '(, *' || entry || ')*)?\}'),
    'no_news_score': existing_news = 'False' AND sentiment_score IS DISTINCT FROM 0
} AS breaks
FROM cleaned
