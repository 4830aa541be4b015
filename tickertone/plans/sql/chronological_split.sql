WITH counted AS (
    SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS from_end,
        (3 * count(*) OVER (PARTITION BY symbol) + 9) // 10 AS test_rows
    FROM ticker_sentiment_job
)
SELECT symbol, trade_date, if(from_end <= test_rows, 'test', 'train') AS split_name,
    from_end - test_rows BETWEEN 1 AND 9 AS near_test
FROM counted
