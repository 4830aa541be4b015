WITH days AS (
    SELECT *, returns - (pow(1.02, 1 / 252) - 1) AS x, strategy_returns_tc - (pow(1.02, 1 / 252) - 1) AS y
    FROM backtest_ledger WHERE isfinite(returns)
), lines AS (
    SELECT symbol, model_name, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(x) AS m, regr_sxx(y, x) AS s
    FROM days GROUP BY ALL
    HAVING count(*) >= 3 AND max(returns) - min(returns) > 1e-9
)
SELECT symbol, model_name, count(*) AS trading_days, avg(predicted_signal) AS net_exposure,
    net_exposure * sum(returns) AS exposure_log_return,
    sum(strategy_returns) - exposure_log_return AS timing_log_return,
    -0.001::DOUBLE * sum(trades) AS cost_log_return,
    b AS beta, 252 * a AS alpha,
    252 * sqrt(sum(pow(y - a - b * x, 2)) / (trading_days - 2) * (1 / trading_days + m * m / s)) AS alpha_error
FROM days LEFT JOIN lines USING (symbol, model_name)
GROUP BY symbol, model_name, a, b, m, s
