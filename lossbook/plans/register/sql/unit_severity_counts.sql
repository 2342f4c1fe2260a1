SELECT business_unit, severity, count(*) AS incident_count FROM register_etl GROUP BY ALL
