WITH repeated AS (
    SELECT
        incident_id,
        sum(copies)::BIGINT AS row_count,
        min(first_seq) AS first_seq,
        count(*) AS version_count
    FROM (
        SELECT * EXCLUDE (keep_order), count(*) AS copies, min(keep_order) AS first_seq
        FROM export_rows
        WHERE source = 'register'
        GROUP BY ALL
    )
    GROUP BY incident_id
    HAVING row_count > 1
),
compared AS (
    SELECT incident_id, column_name, count(DISTINCT [value]) > 1 AS differs
    FROM export_cells
    JOIN raw_incidents USING (ingest_seq)
    GROUP BY ALL
)
SELECT
    incident_id, row_count, first_seq, version_count,
    coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS differing_columns
FROM repeated
JOIN compared USING (incident_id)
GROUP BY ALL
