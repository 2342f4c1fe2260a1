-- One row per exported value, with missing-value markers as null.
SELECT
    keep_order AS ingest_seq, column_name, value,
    regexp_replace(value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS stripped,
    regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
        AND TRY_CAST(value AS DATE) IS NOT NULL AS is_date,
    regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND coalesce(isfinite(TRY_CAST(value AS DOUBLE)), false) AS is_number
FROM export_rows
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source, keep_order))))
WHERE source = 'register'
