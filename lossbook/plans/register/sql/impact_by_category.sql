SELECT
    risk_category,
    count(*) AS incident_count,
    sum(financial_impact_eur::DECIMAL(38, 2))::DOUBLE AS total_impact_eur,
    round(avg(round(financial_impact_eur * 100))) / 100 AS avg_impact_eur
FROM register_etl
GROUP BY ALL
