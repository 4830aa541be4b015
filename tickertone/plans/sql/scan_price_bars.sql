SELECT * FROM distinct_bars
