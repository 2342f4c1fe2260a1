SELECT
    month, risk_category,
    count(incident_id) AS incident_count,
    coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE AS total_financial_impact_eur,
    avg(severity_score) AS avg_severity_score,
    count(*) FILTER (control_failure) AS control_failure_count
FROM register_etl
GROUP BY ALL
