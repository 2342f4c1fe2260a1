SELECT
    window_start, risk_category,
    count(*) AS report_count,
    count(*) FILTER (severity IN ('High', 'Critical')) AS high_critical_count,
    sum(estimated_financial_impact_eur) AS exposure_eur
FROM (
    SELECT *, submitted_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM rule_records
    WHERE submitted_at + INTERVAL 72 HOUR >= received_at
)
GROUP BY ALL
