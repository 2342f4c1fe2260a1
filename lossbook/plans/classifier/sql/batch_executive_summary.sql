SELECT * FROM executive_summaries WHERE batch_id IS NOT NULL
