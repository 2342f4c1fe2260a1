SELECT
    month, risk_category, source_system,
    count(*) AS incident_count,
    sum(deliveries)::BIGINT AS bronze_rows,
    coalesce(sum(financial_impact_eur), 0) AS landed_impact_eur,
    count(*) FILTER (financial_impact_eur IS NULL) AS missing_impacts,
    min(landing_seq) AS first_landing_seq,
    max(landing_seq) AS last_landing_seq
FROM first_landings
GROUP BY ALL
