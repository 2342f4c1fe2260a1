SELECT
    source_system,
    landed_at::DATE AS landed_date,
    count(*) AS bronze_rows,
    count(DISTINCT landing_seq) AS deliveries,
    count(*) FILTER (financial_impact_eur IS NULL) AS missing_impacts,
    max(landing_seq) AS last_landing_seq
FROM landed_incidents
GROUP BY ALL
