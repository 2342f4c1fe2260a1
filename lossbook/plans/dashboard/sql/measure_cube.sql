-- The headline measures for each subset of the three slicers.
SELECT
    coalesce(nullif(concat_ws(
        '+',
        CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(status) = 0 THEN 'status' END,
        CASE WHEN grouping(month) = 0 THEN 'month' END
    ), ''), 'none') AS sliced_by,
    region, status, month,
    count(*) AS total_incidents,
    coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE AS total_financial_impact_eur,
    count(*) FILTER (severity IN ('High', 'Critical')) AS high_critical_incidents,
    avg(control_failure::INTEGER) AS control_failure_rate,
    avg(resolution_days) FILTER (status = 'Closed') AS avg_resolution_days
FROM register_etl
GROUP BY CUBE (region, status, month)
