SELECT
    risk_category, severity,
    count(financial_impact_eur) AS stated_rows,
    count(*) FILTER (financial_impact_eur IS NULL) AS missing_rows,
    median_impact_eur,
    count(median_impact_eur) FILTER (financial_impact_eur IS NULL AND is_kept) AS filled_incidents
FROM dated_rows
WHERE source = 'register'
GROUP BY ALL
