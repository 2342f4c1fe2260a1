SELECT
    report_id, report.incident_id,
    arg_max(status, (changed_at, update_id)) AS status,
    max(changed_at) FILTER (status IS NOT NULL) AS status_changed_at,
    arg_max(financial_impact_eur, (changed_at, update_id)) AS financial_impact_eur
FROM distinct_reports AS report
LEFT JOIN amendments
    ON amendments.incident_id = report.incident_id AND changed_at <= report.received_at
WHERE report.incident_id IS NOT NULL
GROUP BY ALL
