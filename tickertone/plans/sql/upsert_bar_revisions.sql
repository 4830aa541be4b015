WITH winners AS (
    SELECT symbol, trade_date, revision_id, volume,
        list_transform([adj_close, close_price, high_price, low_price, open_price], lambda p: if(isfinite(p), p, NULL)) AS prices
    FROM bar_revisions
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, revision_id DESC) = 1
), stored AS (
    SELECT symbol, trade_date, volume, [adj_close, close_price, high_price, low_price, open_price] AS prices FROM distinct_bars
), merged AS (
    SELECT symbol, trade_date, revision_id, coalesce(winners.prices, stored.prices) AS p,
        if(revision_id IS NULL, stored.volume, winners.volume) AS v,
        CASE WHEN stored.prices IS NULL THEN 'inserted'
            WHEN p IS DISTINCT FROM stored.prices OR v IS DISTINCT FROM stored.volume THEN 'updated'
            ELSE 'unchanged' END AS change_kind
    FROM stored FULL JOIN winners USING (symbol, trade_date)
)
SELECT symbol, trade_date, p[1] AS adj_close, p[2] AS close_price, p[3] AS high_price, p[4] AS low_price,
    p[5] AS open_price, v AS volume, revision_id, change_kind
FROM merged
