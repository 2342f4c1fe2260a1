SELECT
    *,
    100 * (total_incidents - lag(total_incidents) OVER months)
        / nullif(lag(total_incidents) OVER months, 0) AS mom_change_pct
FROM (
    SELECT
        strftime(first_day, '%Y-%m') AS month,
        count(date_occurred) AS total_incidents,
        coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE
            AS total_financial_impact_eur,
        count(*) FILTER (severity IN ('High', 'Critical')) AS high_critical_incidents,
        avg(control_failure::INTEGER) AS control_failure_rate,
        avg(resolution_days) FILTER (status = 'Closed') AS avg_resolution_days
    FROM generate_series(DATE '2024-12-01', DATE '2026-08-01', INTERVAL 1 MONTH) AS _(first_day)
    LEFT JOIN register_etl
        ON date_trunc('month', date_occurred) = first_day
        AND region IN ('QP', 'QR', 'QZ')
        AND status IN ('In Progress', 'Closed')
    GROUP BY first_day
)
WINDOW months AS (ORDER BY month)
QUALIFY month >= '2025-01'
