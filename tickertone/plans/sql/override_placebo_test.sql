-- Every ledger is worked out in full: one for each series, shift and threshold.
WITH days AS (
    SELECT symbol, model_name, predicted_signal, if(isfinite(returns), returns, 0) AS returns,
        coalesce(sentiment_score, 0) AS score, count(*) OVER (PARTITION BY symbol, model_name) AS n,
        row_number() OVER (PARTITION BY symbol, model_name ORDER BY trade_date) - 1 AS i
    FROM signal_returns LEFT JOIN daily_scores USING (symbol, trade_date)
), positions AS (
    SELECT symbol, model_name, (news.i - own.i + own.n) % own.n AS shift, threshold, own.i, own.returns,
        CASE WHEN news.score < -threshold THEN -1 WHEN news.score > threshold THEN 1 ELSE own.predicted_signal END AS held
    FROM days own JOIN days news USING (symbol, model_name), unnest([5, 10, 20, 40, 80, 90, 100]) thresholds(threshold)
), earned AS (
    SELECT *, held * returns - 0.001::DOUBLE
        * (held IS DISTINCT FROM lag(held) OVER (PARTITION BY symbol, model_name, shift, threshold ORDER BY i))::INTEGER AS net
    FROM positions
), gains AS (
    SELECT symbol, model_name, shift, threshold,
        sum(net) - arg_max(sum(net), threshold) OVER (PARTITION BY symbol, model_name, shift) AS gain
    FROM earned GROUP BY symbol, model_name, shift, threshold
    QUALIFY threshold < 100
), leading_gains AS (
    SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY symbol, model_name, shift) - 1e-9
), shifts AS (
    SELECT symbol, model_name, shift, max(gain) AS gain, max(threshold) AS threshold,
        arg_min(max(gain), shift) OVER (PARTITION BY symbol, model_name) AS true_gain
    FROM leading_gains GROUP BY symbol, model_name, shift
)
SELECT symbol, model_name, count(*) AS trading_days, arg_min(threshold, shift) AS best_threshold,
    max(true_gain) AS best_gain, avg(gain) FILTER (shift > 0) AS placebo_gain,
    count(*) FILTER (gain >= true_gain - 1e-9) AS shifts_as_good, shifts_as_good / trading_days AS p_value
FROM shifts
GROUP BY symbol, model_name
