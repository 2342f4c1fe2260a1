SELECT * EXCLUDE (batch_id) FROM executive_summaries WHERE batch_id IS NULL
