-- Every page with its array of articles, which is null unless the page is good.
WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END::JSON -> '$.data' AS listed FROM news_pages
)
SELECT * EXCLUDE (listed), CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS items FROM parsed
