SELECT
    incident_id,
    arg_max(status, (changed_at, update_id)) FILTER (change_type = 'amend') AS status,
    arg_max(severity, (changed_at, update_id)) FILTER (change_type = 'amend') AS severity,
    arg_max(financial_impact_eur, (changed_at, update_id)) FILTER (change_type = 'amend')
        AS financial_impact_eur,
    bool_or(change_type IN ('withdraw', 'merge')) AS is_removed,
    max(changed_at) AS last_changed_at
FROM incident_updates
GROUP BY ALL
