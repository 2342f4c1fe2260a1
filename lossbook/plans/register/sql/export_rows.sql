-- The rows of the register export and the usable records of delivered files, with missing-value
-- markers as null. Each source is cleaned on its own, and the lowest keep_order stands for an id.
SELECT
    source, keep_order,
    CASE WHEN COLUMNS(* EXCLUDE (source, keep_order)) NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (source, keep_order)) END
FROM (
    SELECT 'register' AS source, ingest_seq AS keep_order, * EXCLUDE (ingest_seq)
    FROM raw_incidents
    UNION ALL BY NAME
    SELECT
        'files' AS source,
        row_number() OVER (ORDER BY delivered_at DESC, file_id DESC, record_no DESC) AS keep_order,
        records.* EXCLUDE (file_id, record_no, problem)
    FROM read_export_files AS records
    JOIN export_files USING (file_id)
    WHERE incident_id IS NOT NULL
)
