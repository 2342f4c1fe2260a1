SELECT
    business_unit,
    count(*) AS incident_count,
    round(sum(financial_impact_eur::DECIMAL(38, 6)), 2)::DOUBLE AS total_impact_eur,
    round(1000 * count(*) FILTER (severity IN ('High', 'Critical')) / count(*)) / 10
        AS pct_high_or_critical
FROM medallion_silver
GROUP BY ALL
