WITH expected AS (
    SELECT fetch_id, request_symbol, unnest(range(1, least(max(page_number), 149) + 1))::INTEGER AS page_number
    FROM news_pages GROUP BY fetch_id, request_symbol
)
SELECT fetch_id, request_symbol, page_number, count(page_id) AS attempts,
    last(http_status ORDER BY fetched_at, page_id) AS last_status,
    CASE WHEN attempts = 0 THEN 'never_fetched' WHEN last_status = 200 THEN 'bad_payload' ELSE 'request_failed' END AS reason
FROM expected LEFT JOIN checked_pages USING (fetch_id, request_symbol, page_number)
GROUP BY fetch_id, request_symbol, page_number
HAVING count(items) = 0
