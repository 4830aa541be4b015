-- The articles on good pages that have a readable publish time.
WITH listed AS (
    SELECT page_id, fetched_at, request_symbol, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index
    FROM checked_pages
), flat AS (
    SELECT page_id, item_index::INTEGER AS item_index, upper(request_symbol) AS symbol,
        try_cast(item ->> '$.id' AS BIGINT) AS article_id,
        try_cast(item ->> '$.relationships.author.data.id' AS BIGINT) AS author_id,
        item ->> '$.attributes.publishOn' AS published_at,
        CASE WHEN json_type(item, '$.attributes.title') NOT IN ('OBJECT', 'ARRAY')
            THEN item ->> '$.attributes.title' END AS title,
        try_cast(item ->> '$.attributes.commentCount' AS BIGINT) AS comment_count,
        try_cast(item ->> '$.attributes.isLockedPro' AS BOOLEAN) AS is_locked,
        CASE WHEN json_type(item, '$.relationships.secondaryTickers.data') = 'ARRAY'
            THEN coalesce(array_to_string(item ->> '$.relationships.secondaryTickers.data[*].id', ','), '') END
            AS secondary_tickers,
        fetched_at
    FROM listed
)
SELECT *, epoch(try_cast(published_at AS TIMESTAMPTZ)) AS published
FROM flat
WHERE regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d{2}:[0-5]\d)')
    AND published IS NOT NULL
