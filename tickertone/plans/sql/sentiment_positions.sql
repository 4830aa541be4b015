WITH priced AS (
    SELECT *, lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) / nullif(close_price, 0) AS ratio
    FROM ticker_sentiment_job
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 2
)
SELECT symbol, trade_date, threshold AS variant,
    CASE WHEN ratio > 0 THEN ln(ratio) WHEN ratio = 0 THEN '-inf'::DOUBLE ELSE 0 END AS returns,
    if(abs(sentiment_score) > threshold, sign(sentiment_score), 0) AS predicted_signal
FROM priced, unnest([5, 10, 20, 40, 80, 90]) thresholds(threshold)
