SELECT
    incident_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    status,
    changed_at AS valid_from,
    lead(changed_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM amendments
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY incident_id ORDER BY changed_at, update_id)
)
WINDOW versions AS (PARTITION BY incident_id ORDER BY changed_at, update_id)
