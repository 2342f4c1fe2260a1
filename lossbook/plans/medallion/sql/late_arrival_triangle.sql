SELECT
    month,
    greatest(datediff('month', date_occurred, landed_at), 0)::INTEGER AS months_late,
    count(*) AS incident_count,
    (sum(count(*)) OVER so_far)::BIGINT AS cumulative_count,
    coalesce(sum(sum(financial_impact_eur)) OVER so_far, 0) AS cumulative_impact_eur,
    cumulative_count / sum(count(*)) OVER (PARTITION BY month) AS completeness
FROM booked_incidents
WHERE month IS NOT NULL
GROUP BY month, months_late
WINDOW so_far AS (PARTITION BY month ORDER BY months_late)
