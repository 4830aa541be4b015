WITH quarters AS (
    SELECT symbol, variant.model_name, variant.threshold, date_trunc('quarter', trade_date)::DATE AS quarter_start,
        count(*) AS trading_days, sum(if(isfinite(strategy_returns_tc), strategy_returns_tc, 0)) AS earned
    FROM ledger_of(daily_override_positions) GROUP BY ALL
), records AS (
    SELECT now.*, sum(past.earned) AS record
    FROM quarters now JOIN quarters past USING (symbol, model_name, threshold)
    WHERE past.quarter_start < now.quarter_start
    GROUP BY ALL
), compared AS (
    SELECT *, max(record) OVER (PARTITION BY symbol, model_name, quarter_start) - record <= 1e-9 AS ties FROM records
)
SELECT symbol, model_name, quarter_start, max(threshold) FILTER (ties) AS chosen_threshold,
    max(trading_days) AS trading_days, arg_max(earned, threshold) FILTER (ties) AS chosen_log_return,
    max(earned) FILTER (threshold = 100) AS base_log_return
FROM compared GROUP BY ALL
