-- Every delivered article with its dates, probabilities and label.
WITH checked AS (
    SELECT *, CASE WHEN len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
        THEN list_transform(logits, lambda logit: exp(logit - list_max(logits))) END AS powers
    FROM news_articles
)
SELECT * EXCLUDE (powers),
    CASE WHEN regexp_matches(published_at, '^\d{4}-\d{2}-\d{2}') THEN try_cast(published_at[1:10] AS DATE) END
        AS publish_date,
    CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d{2}:[0-5]\d)')
        THEN make_timestamp(epoch_us(try_cast(published_at AS TIMESTAMPTZ))) END AS published_utc,
    powers[1] / (powers[1] + powers[2] + powers[3]) AS positive,
    powers[2] / (powers[1] + powers[2] + powers[3]) AS negative,
    powers[3] / (powers[1] + powers[2] + powers[3]) AS neutral,
    CASE WHEN powers IS NOT NULL THEN ['positive', 'negative', 'neutral'][list_position(logits, list_max(logits))] END
        AS sentiment_label
FROM checked
