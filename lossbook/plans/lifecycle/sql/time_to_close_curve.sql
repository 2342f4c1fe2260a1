WITH durations AS (
    SELECT risk_category, ceil(age_days)::INTEGER AS duration_days, status
    FROM register_etl
    WHERE age_days BETWEEN 0 AND 10000
)
SELECT
    *,
    product(1 - closed / at_risk) OVER (PARTITION BY risk_category ORDER BY duration_days)
        AS share_still_open
FROM (
    SELECT
        risk_category, duration_days,
        (
            SELECT count(*) FROM durations AS other
            WHERE other.risk_category IS NOT DISTINCT FROM closing.risk_category
                AND other.duration_days >= closing.duration_days
        ) AS at_risk,
        count(*) AS closed
    FROM durations AS closing
    WHERE status = 'Closed'
    GROUP BY risk_category, duration_days
)
