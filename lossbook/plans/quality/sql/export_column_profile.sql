SELECT
    column_name,
    count(ingest_seq) - count(value) AS missing_count,
    count(*) FILTER (value <> stripped) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    CASE
        WHEN column_name IN ('date_occurred', 'date_reported')
            THEN count(value) FILTER (NOT is_date)
        WHEN column_name IN ('financial_impact_eur', 'resolution_days')
            THEN count(value) FILTER (NOT is_number)
    END AS invalid_count
FROM (DESCRIBE SELECT * EXCLUDE (ingest_seq) FROM raw_incidents)
LEFT JOIN export_cells USING (column_name)
GROUP BY column_name
