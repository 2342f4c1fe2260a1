WITH final_rows AS (
    SELECT
        merge_action AS origin, date_occurred, month, severity, financial_impact_eur, status,
        resolution_days, control_failure
    FROM merge_export_files
    UNION ALL
    SELECT origin, date_occurred, month, severity, financial_impact_eur, status, NULL, false
    FROM merge_classified_reports
    ANTI JOIN merge_export_files USING (incident_id)
    WHERE origin = 'classifier'
), months AS (
    SELECT strftime(unnest(generate_series(
        date_trunc('month', min(date_occurred)), max(date_occurred), INTERVAL 1 MONTH
    )), '%Y-%m') AS month
    FROM (SELECT date_occurred FROM register_etl UNION SELECT date_occurred FROM final_rows)
), exported AS (
    SELECT month, count(*) AS incidents, sum(financial_impact_eur) AS impact
    FROM register_etl
    GROUP BY month
)
SELECT
    month,
    coalesce(incidents, 0) AS count_before,
    coalesce(impact, 0) AS impact_before_eur,
    count(*) FILTER (origin IN ('inserted', 'replaced')) AS from_files,
    count(*) FILTER (origin = 'classifier') AS from_reports,
    count(origin) AS total_incidents,
    coalesce(sum(financial_impact_eur), 0) AS total_financial_impact_eur,
    count(*) FILTER (severity IN ('High', 'Critical')) AS high_critical_incidents,
    avg(control_failure::INTEGER) AS control_failure_rate,
    avg(resolution_days) FILTER (status = 'Closed') AS avg_resolution_days,
    100 * (count(origin) - lag(count(origin)) OVER in_order)
        / nullif(lag(count(origin)) OVER in_order, 0) AS mom_change_pct
FROM months
LEFT JOIN exported USING (month)
LEFT JOIN final_rows USING (month)
GROUP BY month, incidents, impact
WINDOW in_order AS (ORDER BY month)
