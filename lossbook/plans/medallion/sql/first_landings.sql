-- The standardized first delivery of each id, null being one, with the number of its deliveries.
SELECT
    *,
    coalesce(list_position(['Low', 'Medium', 'High'], severity), 4) AS severity_score,
    strftime(date_occurred, '%Y-%m') AS month
FROM (
    SELECT
        * REPLACE (
            upper(trim(region, ' ')) AS region,
            CASE WHEN regexp_full_match(date_occurred, '\d{4}-\d\d-\d\d')
                AND date_occurred >= '0001' THEN TRY_CAST(date_occurred AS DATE)
            END AS date_occurred
        ),
        count(*) OVER (PARTITION BY incident_id) AS deliveries
    FROM landed_incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY landing_seq) = 1
)
