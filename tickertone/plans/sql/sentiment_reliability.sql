SELECT sentiment_label, least(floor(greatest(positive, negative, neutral) * 10), 9) / 10 AS confidence_from,
    count(*) AS examples, avg(greatest(positive, negative, neutral)) AS mean_confidence,
    avg((sentiment_label = human_label)::INTEGER) AS accuracy
FROM scored_articles JOIN headline_labels USING (article_id)
WHERE sentiment_label IS NOT NULL AND human_label IN ('positive', 'negative', 'neutral')
GROUP BY sentiment_label, confidence_from
