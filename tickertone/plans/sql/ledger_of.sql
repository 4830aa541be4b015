-- The ledger of a table of positions, in which a symbol and a variant make a series.
WITH earned AS (
    SELECT *, if(predicted_signal = 0, 0, predicted_signal * returns) + 0 AS strategy_returns,
        (predicted_signal IS DISTINCT FROM lag(predicted_signal) OVER days)::INTEGER AS trades
    FROM $source
    WINDOW days AS (PARTITION BY symbol, variant ORDER BY trade_date)
), summed AS (
    SELECT *, strategy_returns - 0.001::DOUBLE * trades AS strategy_returns_tc,
        nullif(sum(returns) OVER days, 'nan'::DOUBLE) AS cum_returns,
        nullif(sum(strategy_returns) OVER days, 'nan'::DOUBLE) AS cum_strategy_returns,
        nullif(sum(strategy_returns - 0.001::DOUBLE * trades) OVER days, 'nan'::DOUBLE) AS cum_net
    FROM earned
    WINDOW days AS (PARTITION BY symbol, variant ORDER BY trade_date)
)
SELECT * EXCLUDE (cum_net), exp(cum_returns) AS accum_buy_and_hold, exp(cum_strategy_returns) AS accum_strategy_returns,
    exp(cum_net) AS accum_strategy_returns_tc,
    nullif(exp(cum_strategy_returns) / nullif(max(exp(cum_strategy_returns)) OVER days, 0), 'nan'::DOUBLE) - 1 AS drawdown
FROM summed
WINDOW days AS (PARTITION BY symbol, variant ORDER BY trade_date)
