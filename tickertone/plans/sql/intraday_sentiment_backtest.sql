WITH scored AS (
    SELECT bar.*, (avg(positive) - avg(negative)) * (1 - avg(neutral)) * 100 AS score
    FROM intraday_quotes bar LEFT JOIN scored_articles article
        ON article.symbol = bar.symbol AND published_utc <= bar_end AND published_utc > bar_end - INTERVAL 60 MINUTE
    GROUP BY ALL
), signals AS (
    SELECT *, ln(lead(close_price) OVER (PARTITION BY symbol, trade_date ORDER BY bar_end) / close_price) AS gain,
        if(gain IS NOT NULL AND abs(score) > 20, sign(score), 0) AS signal
    FROM scored
), traded AS (
    SELECT *, signal <> lag(signal, 1, 0) OVER (PARTITION BY symbol, trade_date ORDER BY bar_end) AS is_trade FROM signals
)
SELECT symbol, trade_date, count(*) AS bars, count(*) FILTER (signal <> 0) AS invested_bars,
    count(*) FILTER (is_trade) AS trades, coalesce(sum(signal * gain), 0) AS gross_log_return,
    gross_log_return - 0.001::DOUBLE * trades AS net_log_return
FROM traded GROUP BY symbol, trade_date
