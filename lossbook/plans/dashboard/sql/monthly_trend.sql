SELECT
    *,
    100 * (incident_count - lag(incident_count) OVER months)
        / nullif(lag(incident_count) OVER months, 0) AS mom_change_pct
FROM (
    SELECT
        month,
        sum(incident_count)::BIGINT AS incident_count,
        sum(total_financial_impact_eur::DECIMAL(38, 2))::DOUBLE AS total_financial_impact_eur
    FROM incident_calendar
    GROUP BY month
)
WINDOW months AS (ORDER BY month)
