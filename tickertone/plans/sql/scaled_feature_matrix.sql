WITH cells AS (
    SELECT symbol, trade_date, split_name, barrier_label, unnest(range(16)) AS feature,
        unnest(list_transform([
            adj_close, close_price, high_price, low_price, open_price, volume, sma_20, sma_50, ema_20, volatility_20,
            rsi, momentum_10, existing_news::INTEGER, total_comments, article_count, sentiment_score
        ], lambda x: if(isfinite(x), x, 0))) AS x
    FROM ticker_sentiment_job JOIN chronological_split USING (symbol, trade_date)
), moments AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE split_name = 'train' GROUP BY feature
), scaled AS (
    SELECT symbol, trade_date, split_name, barrier_label, list((x - mean) / deviation ORDER BY feature) AS z
    FROM cells LEFT JOIN moments USING (feature)
    GROUP BY ALL
)
SELECT symbol, trade_date, split_name, barrier_label,
    z[1] AS z_adj_close, z[2] AS z_close_price, z[3] AS z_high_price, z[4] AS z_low_price, z[5] AS z_open_price,
    z[6] AS z_volume, z[7] AS z_sma_20, z[8] AS z_sma_50, z[9] AS z_ema_20, z[10] AS z_volatility_20, z[11] AS z_rsi,
    z[12] AS z_momentum_10, z[13] AS z_existing_news, z[14] AS z_total_comments, z[15] AS z_article_count,
    z[16] AS z_sentiment_score
FROM scaled
