WITH RECURSIVE links AS (
    SELECT incident_id, arg_max(merged_into, (changed_at, update_id)) AS target
    FROM incident_updates
    WHERE change_type = 'merge' AND merged_into IS NOT NULL
    GROUP BY ALL
),
absorbed AS (
    SELECT incident_id, target AS surviving_incident_id, 1 AS hops
    FROM links
    WHERE target NOT IN (SELECT incident_id FROM links)
    UNION ALL
    SELECT links.incident_id, surviving_incident_id, hops + 1
    FROM absorbed
    JOIN links ON links.target = absorbed.incident_id
)
SELECT incident_id, surviving_incident_id, hops, hops IS NULL AS is_circular
FROM links
LEFT JOIN absorbed USING (incident_id)
