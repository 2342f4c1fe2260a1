SELECT
    *,
    row_number() OVER (PARTITION BY control_owner ORDER BY due_at, report_id) AS queue_position
FROM (
    SELECT
        report_id,
        split_part(risk_category, ',', 1) AS control_owner,
        severity,
        CASE WHEN severity IN ('High', 'Critical') THEN received_at + INTERVAL 24 HOUR ELSE
            [received_at + to_days(days) FOR days IN range(1, 8)
                IF isodow(received_at + to_days(days)) <= 5][5]
        END AS due_at
    FROM rule_records
    ANTI JOIN analyst_labels USING (report_id)
)
