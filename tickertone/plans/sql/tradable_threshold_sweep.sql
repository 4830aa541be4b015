SELECT * FROM sweep_of(session_override_positions)
