-- Daily returns with each row's position in its symbol's series.
SELECT *,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n,
    count(*) OVER (PARTITION BY symbol) AS series_rows
FROM daily_returns
