-- Exported rows with tidy labels and parsed values. Nothing is dropped or filled yet.
WITH parsed AS (
    SELECT
        source, keep_order, incident_id, description,
        regexp_replace(
            COLUMNS('^(business_unit|region|.*_category|severity|status|reported_by_role)$'),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        ) AS '\0',
        CASE
            WHEN regexp_full_match(COLUMNS('^date_.*'), '\d{4}-\d\d-\d\d')
                AND COLUMNS('^date_.*') >= '0001'
            THEN TRY_CAST(COLUMNS('^date_.*') AS DATE)
        END AS '\0',
        CASE
            WHEN regexp_full_match(
                COLUMNS('.*_(eur|days)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            ) AND isfinite(TRY_CAST(COLUMNS('.*_(eur|days)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('.*_(eur|days)$') AS DOUBLE)
        END AS '\0',
        coalesce(lower(control_failure) IN ('true', '1'), false) AS control_failure
    FROM export_rows
)
SELECT parsed.* REPLACE (
    coalesce(category, risk_category) AS risk_category,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(business_unit, '\pL+|\PL')],
        ''
    ) AS business_unit
)
FROM parsed
LEFT JOIN seven_categories ON lower(category) = lower(risk_category)
