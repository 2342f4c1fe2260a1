WITH first_load AS (
    SELECT
        CASE WHEN regexp_full_match(date_occurred, '\d{4}-\d\d-\d\d') AND date_occurred >= '0001'
            THEN strftime(TRY_CAST(date_occurred AS DATE), '%Y-%m')
        END AS month,
        risk_category,
        true AS was_counted
    FROM landed_incidents
    WHERE landed_at < TIMESTAMP '2026-08-01'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY landing_seq) = 1
)
SELECT
    month, risk_category,
    count(was_counted) AS count_before,
    coalesce(any_value(incident_count), 0) AS incident_count,
    any_value(total_impact_eur) AS total_impact_eur,
    any_value(avg_severity_score) AS avg_severity_score
FROM (FROM first_load UNION ALL BY NAME FROM gold_monthly_risk_summary)
GROUP BY ALL
