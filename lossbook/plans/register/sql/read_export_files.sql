WITH lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"?|[^"\r\n]|\r[^"\r\n])+'
        ) AS lines
        FROM export_files
    )
),
fields AS (
    SELECT
        file_id, record_no, place, is_cut_off,
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END AS value
    FROM (
        SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM (
            SELECT
                file_id, record_no,
                regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^",])*)', 1) AS fields,
                length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 1 AS is_cut_off
            FROM lines
        )
    )
),
records AS (
    SELECT file_id, record_no, is_cut_off, list(value ORDER BY place) AS fields
    FROM fields
    GROUP BY ALL
),
named AS (
    SELECT
        file_id, record.record_no::INTEGER AS record_no,
        CASE
            WHEN record.is_cut_off THEN 'unclosed_quote'
            WHEN len(record.fields) > len(header.fields) THEN 'extra_fields'
        END AS problem,
        record.fields[list_position(header.fields, 'incident_id')] AS incident_id,
        record.fields[list_position(header.fields, 'date_occurred')] AS date_occurred,
        record.fields[list_position(header.fields, 'date_reported')] AS date_reported,
        record.fields[list_position(header.fields, 'business_unit')] AS business_unit,
        record.fields[list_position(header.fields, 'region')] AS region,
        record.fields[list_position(header.fields, 'risk_category')] AS risk_category,
        record.fields[list_position(header.fields, 'sub_category')] AS sub_category,
        record.fields[list_position(header.fields, 'description')] AS description,
        record.fields[list_position(header.fields, 'severity')] AS severity,
        record.fields[list_position(header.fields, 'financial_impact_eur')] AS financial_impact_eur,
        record.fields[list_position(header.fields, 'status')] AS status,
        record.fields[list_position(header.fields, 'resolution_days')] AS resolution_days,
        record.fields[list_position(header.fields, 'reported_by_role')] AS reported_by_role,
        record.fields[list_position(header.fields, 'control_failure')] AS control_failure
    FROM records AS record
    JOIN records AS header USING (file_id)
    WHERE header.record_no = 0 AND record.record_no > 0
)
SELECT
    file_id, record_no, problem,
    CASE WHEN problem IS NULL AND COLUMNS(* EXCLUDE (file_id, record_no, problem)) NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (file_id, record_no, problem)) END
FROM named
