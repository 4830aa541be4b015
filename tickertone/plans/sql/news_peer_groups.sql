WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer
    FROM symbol_pairs WHERE 50 * shared_articles >= articles_of_either
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM news_articles
    UNION
    SELECT reachable.symbol, peer FROM reachable JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS direct_peers
FROM reachable GROUP BY symbol
