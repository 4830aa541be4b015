SELECT model_name, lower_threshold, upper_threshold, count(*) AS signals,
    count(*) FILTER (sentiment_score NOT BETWEEN lower_threshold AND upper_threshold) AS triggered,
    count(*) FILTER (sentiment_score < lower_threshold AND predicted_signal <> -1) AS changed_to_sell,
    count(*) FILTER (sentiment_score > upper_threshold AND predicted_signal <> 1) AS changed_to_buy,
    changed_to_sell + changed_to_buy AS changed_signals
FROM sentiment_override,
    unnest([-5, -10, -20, -40, -80, -90]) lowers(lower_threshold),
    unnest([5, 10, 20, 40, 80, 90]) uppers(upper_threshold)
GROUP BY model_name, lower_threshold, upper_threshold
