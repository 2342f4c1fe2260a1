SELECT batch_id, file_name, delivered_at
FROM report_batches
ANTI JOIN accepted_batches USING (batch_id)
