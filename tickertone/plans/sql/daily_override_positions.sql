SELECT * FROM threshold_positions(daily_scores)
