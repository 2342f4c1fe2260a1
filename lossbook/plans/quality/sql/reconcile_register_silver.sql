SELECT
    incident_id,
    CASE
        WHEN silver.incident_id IS NULL THEN 'register_only'
        WHEN fact.incident_id IS NULL THEN 'silver_only'
        ELSE 'differs'
    END AS finding,
    [name FOR name IN [
        CASE WHEN fact.date_occurred IS DISTINCT FROM silver.date_occurred THEN 'date_occurred' END,
        CASE WHEN fact.region IS DISTINCT FROM silver.region THEN 'region' END,
        CASE WHEN fact.risk_category IS DISTINCT FROM silver.risk_category THEN 'risk_category' END,
        CASE WHEN fact.sub_category IS DISTINCT FROM silver.sub_category THEN 'sub_category' END,
        CASE WHEN fact.severity IS DISTINCT FROM silver.severity THEN 'severity' END,
        CASE WHEN fact.severity_score IS DISTINCT FROM silver.severity_score
            THEN 'severity_score' END
    ] IF name IS NOT NULL AND fact.incident_id = silver.incident_id] AS differing_columns
FROM register_etl AS fact
FULL JOIN booked_incidents AS silver USING (incident_id)
WHERE incident_id IS NOT NULL AND (finding <> 'differs' OR len(differing_columns) > 0)
