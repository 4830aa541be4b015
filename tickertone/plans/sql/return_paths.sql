-- The extremes of the running sums of returns over each horizon, for the rows that can be labelled.
WITH ahead AS (
    SELECT *, list(simple_return) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS rs
    FROM numbered_returns
), paths AS (
    SELECT symbol, trade_date, horizon,
        list_transform(range(1, horizon + 1), lambda k: list_reduce(rs[1:k], lambda total, r: total + r)) AS sums
    FROM ahead, unnest([5, 10, 20]) horizons(horizon)
    WHERE n + horizon + 1 <= series_rows
)
SELECT symbol, trade_date, horizon, list_max(sums) AS high, list_min(sums) AS low
FROM paths
WHERE sums[horizon] IS NOT NULL
