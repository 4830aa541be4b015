WITH titles AS (
    SELECT sentiment_label, count(*) OVER (PARTITION BY sentiment_label) AS label_titles,
        list_distinct(list_transform(regexp_extract_all(title, '[A-Za-z]+'), lambda word: lower(word))) AS words
    FROM scored_articles WHERE title IS NOT NULL AND sentiment_label IS NOT NULL
)
SELECT sentiment_label, word, label_titles, count(*) AS word_titles
FROM (SELECT sentiment_label, label_titles, unnest(words) AS word FROM titles)
GROUP BY ALL
HAVING 50 * count(*) >= label_titles
