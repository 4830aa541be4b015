-- The word-weight model's probabilities and label for each distinct title of a table.
WITH words AS (
    SELECT title, lower(unnest(list_append(regexp_extract_all(title, '[A-Za-z]+'), NULL))) AS word
    FROM (SELECT DISTINCT title FROM $source WHERE title IS NOT NULL)
), summed AS (
    SELECT title,
        [coalesce(sum(positive_weight), 0), coalesce(sum(negative_weight), 0), coalesce(sum(neutral_weight), 0)] AS logits
    FROM words LEFT JOIN word_weights USING (word)
    GROUP BY title
), raised AS (
    SELECT *, list_transform(logits, lambda logit: exp(logit - list_max(logits))) AS powers FROM summed
)
SELECT title, powers[1] / list_sum(powers) AS positive, powers[2] / list_sum(powers) AS negative,
    powers[3] / list_sum(powers) AS neutral,
    ['positive', 'negative', 'neutral'][list_position(logits, list_max(logits))] AS sentiment_label
FROM raised
