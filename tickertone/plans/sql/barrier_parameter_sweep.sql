WITH cases AS (
    SELECT symbol, trade_date, horizon, deviations, span, deviations * if(span = 20, vol_span_20, vol_span_100) AS barrier
    FROM ewm_volatility,
        unnest([5, 10, 20]) horizons(horizon),
        unnest([1.5, 2.5, 3.5]::DOUBLE[]) widths(deviations),
        unnest([20, 100]) spans(span)
)
SELECT symbol, horizon, deviations, span,
    count(*) FILTER (high >= barrier) AS buys,
    count(*) FILTER (high < barrier AND low <= -barrier) AS sells,
    count(*) FILTER (high < barrier AND low > -barrier) AS holds,
    count(*) FILTER (high IS NULL OR barrier IS NULL) AS unlabelled
FROM cases LEFT JOIN return_paths USING (symbol, trade_date, horizon)
GROUP BY ALL
