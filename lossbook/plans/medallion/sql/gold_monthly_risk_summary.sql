SELECT
    month, risk_category,
    count(*) AS incident_count,
    round(sum(financial_impact_eur::DECIMAL(38, 6)), 2)::DOUBLE AS total_impact_eur,
    round(100 * sum(severity_score) / count(*)) / 100 AS avg_severity_score
FROM medallion_silver
GROUP BY ALL
