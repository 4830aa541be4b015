SELECT symbol, trade_date, close_price, existing_news, article_count, coalesce(sentiment_score, 0) AS sentiment_score,
    if(existing_news, 'News Day', 'No News Day') AS day_type
FROM clip_to_overlap JOIN distinct_bars USING (symbol, trade_date) LEFT JOIN daily_scores USING (symbol, trade_date)
