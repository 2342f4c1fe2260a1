SELECT
    month, risk_category,
    count(*) AS incident_count,
    coalesce(sum(financial_impact_eur), 0) AS stated_impact_eur,
    count(*) FILTER (financial_impact_eur IS NULL) AS missing_impacts,
    avg(severity_score) AS avg_severity_score
FROM first_landings
GROUP BY ALL
