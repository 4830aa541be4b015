WITH named AS (
    SELECT trade_date, split_name, adj_close, close_price, high_price, low_price, open_price, volume::DOUBLE AS volume,
        sma_20, sma_50, ema_20, volatility_20, rsi, momentum_10, existing_news::INTEGER::DOUBLE AS existing_news,
        total_comments::DOUBLE AS total_comments, article_count::DOUBLE AS article_count, sentiment_score
    FROM ticker_sentiment_job JOIN chronological_split USING (symbol, trade_date)
), cells AS (
    SELECT feature_name, if(split_name = 'test', date_trunc('quarter', trade_date)::DATE, NULL) AS quarter_start,
        if(isfinite(cell), cell, 0) AS x
    FROM named UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (trade_date, split_name))))
), trained AS (
    SELECT feature_name, count(*) AS n, list(x ORDER BY x) AS ordered, avg(x) AS mean,
        if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE quarter_start IS NULL GROUP BY ALL
), profiles AS (
    SELECT feature_name, mean, deviation, ordered[1] AS lowest, ordered[n] AS highest,
        list_transform(range(1, 10), lambda k: ordered[(k * n + 9) // 10]) AS edges
    FROM trained
), binned AS (
    SELECT *, len(list_filter(edges, lambda edge: x - edge > 1e-9)) AS bin FROM cells JOIN profiles USING (feature_name)
), shares AS (
    SELECT feature_name, quarter_start, k, (count(*) FILTER (bin = k) + 0.5::DOUBLE) / (count(*) + 5) AS share
    FROM binned, range(10) bins(k) GROUP BY ALL
), indices AS (
    SELECT feature_name, q.quarter_start, sum((q.share - t.share) * ln(q.share / t.share)) AS stability_index
    FROM shares q JOIN shares t USING (feature_name, k)
    WHERE t.quarter_start IS NULL GROUP BY ALL
)
SELECT feature_name, quarter_start, count(*) AS test_rows, avg((x - mean) / deviation) AS mean_z,
    count(*) FILTER (lowest - x > 1e-9 OR x - highest > 1e-9) AS outside_rows, stability_index
FROM binned JOIN indices USING (feature_name, quarter_start)
GROUP BY ALL
