SELECT month, count(*) AS high_severity_incidents
FROM register_etl
WHERE severity IN ('High', 'Critical')
GROUP BY ALL
