WITH together AS (
    SELECT symbol_a, symbol_b, count(*) AS days,
        CASE WHEN count(*) >= 3 AND count(DISTINCT a.simple_return) > 1 AND count(DISTINCT b.simple_return) > 1
            THEN corr(a.simple_return, b.simple_return) END AS return_correlation
    FROM symbol_pairs
    JOIN daily_returns a ON a.symbol = symbol_a
    JOIN daily_returns b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
    WHERE a.simple_return IS NOT NULL AND b.simple_return IS NOT NULL
    GROUP BY ALL
)
SELECT symbol_a, symbol_b, shared_articles, shared_articles / articles_of_either AS jaccard,
    coalesce(days, 0) AS common_days, return_correlation
FROM symbol_pairs LEFT JOIN together USING (symbol_a, symbol_b)
