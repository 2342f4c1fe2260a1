SELECT
    risk_category,
    round(10 * sum(resolution_days) / count(resolution_days)) / 10 AS avg_resolution_days,
    count(*) AS closed_incidents
FROM register_etl
WHERE status = 'Closed'
GROUP BY ALL
