WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT symbol, trade_date AS entry_date, exit_date, if(sentiment_score > 0, 'long', 'short') AS side,
        sign(sentiment_score) * exit_return + 0 AS trade_return
    FROM first_touch_labels JOIN daily_scores USING (symbol, trade_date)
    WHERE abs(sentiment_score) > 20
), chain AS (
    SELECT symbol, 1 AS trade_number, min(entry_date) AS entry_date, arg_min(exit_date, entry_date) AS free_from
    FROM candidates GROUP BY symbol
    UNION ALL
    SELECT chain.symbol, trade_number + 1, min(later.entry_date), arg_min(exit_date, later.entry_date)
    FROM chain JOIN candidates later ON later.symbol = chain.symbol AND later.entry_date >= free_from
    GROUP BY chain.symbol, trade_number
)
SELECT symbol, trade_number, entry_date, exit_date, side, trade_return FROM chain JOIN candidates USING (symbol, entry_date)
