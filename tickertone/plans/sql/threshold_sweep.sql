SELECT * FROM sweep_of(daily_override_positions)
