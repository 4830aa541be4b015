SELECT * FROM distinct_bars WHERE COLUMNS(*) IS NOT NULL
