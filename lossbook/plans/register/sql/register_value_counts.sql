SELECT
    column_name, column_value,
    count(*) AS incident_count,
    (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INTEGER AS frequency_rank
FROM register_etl
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (
    business_unit, region, risk_category, sub_category, severity, status, reported_by_role
))
GROUP BY column_name, column_value
