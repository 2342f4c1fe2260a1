SELECT * FROM measure_cube WHERE total_incidents > 0
