WITH versions AS (
    SELECT symbol, article_id, count(*) AS deliveries,
        arg_min(article, fetched_at) AS earliest, arg_max(article, fetched_at) AS latest
    FROM news_articles article GROUP BY symbol, article_id
)
SELECT symbol, article_id, deliveries, make_timestamp(epoch_us(earliest.fetched_at)) AS first_fetched_at,
    make_timestamp(epoch_us(latest.fetched_at)) AS last_fetched_at, latest.title, latest.comment_count,
    earliest.title IS DISTINCT FROM latest.title AS title_edited, latest.comment_count - earliest.comment_count AS comments_gained
FROM versions
