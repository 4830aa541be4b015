SELECT * FROM threshold_positions(session_scores)
