WITH daily AS (
    SELECT risk_category, date_occurred, count(*) AS incident_count
    FROM booked_incidents
    WHERE risk_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    day.risk_category, day.date_occurred, day.incident_count,
    avg(coalesce(earlier.incident_count, 0)) AS baseline_mean,
    stddev_samp(coalesce(earlier.incident_count, 0)) AS baseline_std
FROM (SELECT *, unnest(generate_series(1, 28))::INTEGER AS days_back FROM daily) AS day
LEFT JOIN daily AS earlier
    ON earlier.risk_category = day.risk_category
    AND earlier.date_occurred = day.date_occurred - days_back
WHERE day.date_occurred >= DATE '2024-01-29'
GROUP BY ALL
HAVING day.incident_count - baseline_mean > 2 * baseline_std + 1e-12
