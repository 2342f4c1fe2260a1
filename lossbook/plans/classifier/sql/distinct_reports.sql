SELECT DISTINCT * FROM incident_reports
