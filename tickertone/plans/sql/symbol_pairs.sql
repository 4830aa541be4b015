-- The pairs of symbols with at least three articles in common.
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS articles FROM (SELECT DISTINCT symbol, article_id FROM news_articles)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_articles,
    a.articles + b.articles - count(*) AS articles_of_either
FROM mentions a JOIN mentions b ON a.article_id = b.article_id AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.articles, b.articles
HAVING count(*) >= 3
