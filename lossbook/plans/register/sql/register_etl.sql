SELECT * EXCLUDE (source) FROM clean_rows WHERE source = 'register'
