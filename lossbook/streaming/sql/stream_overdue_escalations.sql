SELECT report_id, risk_category, received_at, received_at + INTERVAL 24 HOUR AS due_at
FROM rule_records AS report
WHERE severity IN ('High', 'Critical')
    AND due_at < greatest(
        (SELECT max(received_at) FROM incident_reports),
        (SELECT max(labeled_at) FROM analyst_labels)
    )
    AND NOT EXISTS (
        FROM analyst_labels
        WHERE report_id = report.report_id AND labeled_at <= report.received_at + INTERVAL 24 HOUR
    )
