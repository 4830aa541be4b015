WITH results AS (
    SELECT *, max(final_return_tc) OVER (PARTITION BY symbol, model_name) - final_return_tc <= 1e-9 AS ties
    FROM threshold_sweep WHERE isfinite(final_return_tc)
), judged AS (
    SELECT *, threshold = max(threshold) FILTER (ties) OVER (PARTITION BY symbol, model_name) AS is_best FROM results
), board AS (
    SELECT model_name, threshold, count(*) AS symbols, avg(final_return_tc) AS mean_return_tc,
        median(final_return_tc) AS median_return_tc, avg(sharpe_ratio) AS mean_sharpe, min(max_drawdown) AS worst_drawdown,
        count(*) FILTER (outperformance > 1e-9) AS symbols_beating_hold, count(*) FILTER (is_best) AS symbols_best
    FROM judged GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM board rival WHERE rival.median_return_tc - board.median_return_tc > 1e-9)::INTEGER AS place
FROM board
