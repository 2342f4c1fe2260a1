SELECT * EXCLUDE (sliced_by, region, status, month) FROM measure_cube WHERE sliced_by = 'none'
