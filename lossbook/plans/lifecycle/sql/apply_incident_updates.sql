SELECT
    incident_id, risk_category,
    coalesce(state.status, booked.status) AS status,
    coalesce(state.severity, booked.severity) AS severity,
    coalesce(state.financial_impact_eur, booked.financial_impact_eur) AS financial_impact_eur,
    (SELECT count(*) FROM amendments WHERE incident_id = booked.incident_id) AS amendments,
    (SELECT max(changed_at) FROM amendments WHERE incident_id = booked.incident_id)
        AS last_changed_at
FROM booked_incidents AS booked
LEFT JOIN stream_incident_state AS state USING (incident_id)
WHERE is_removed IS NOT TRUE
