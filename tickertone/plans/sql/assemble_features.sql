SELECT symbol, trade_date, barrier_label, coalesce(nullif(COLUMNS(* EXCLUDE (symbol, trade_date, barrier_label))::DOUBLE, '-inf'), 0)
FROM (
    SELECT symbol, trade_date, barrier_label, adj_close, close_price, high_price, low_price, open_price, volume,
        sma_20, sma_50, ema_20, volatility_20, rsi, momentum_10, existing_news, total_comments, article_count, sentiment_score
    FROM ticker_sentiment_job
)
