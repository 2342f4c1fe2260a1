SELECT
    keep_order AS ingest_seq, incident_id,
    CASE WHEN date_occurred IS NULL THEN 'undated' ELSE 'duplicate' END AS reason,
    min(keep_order) FILTER (date_occurred IS NOT NULL) OVER (PARTITION BY incident_id) AS kept_seq
FROM typed_rows
WHERE source = 'register'
QUALIFY ingest_seq IS DISTINCT FROM kept_seq
