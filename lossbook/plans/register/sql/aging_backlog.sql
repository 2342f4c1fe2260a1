SELECT
    incident_id, region, business_unit, risk_category, severity, status, age_days, control_failure
FROM register_etl
WHERE control_failure AND status IS DISTINCT FROM 'Closed'
ORDER BY age_days DESC, incident_id NULLS LAST
LIMIT 25
