WITH RECURSIVE links AS (
    SELECT unnest([a, b]) AS one_end, unnest([b, a]) AS other_end
    FROM (
        SELECT incident_id AS a, merged_into AS b FROM incident_updates WHERE change_type = 'merge'
        UNION
        SELECT incident_id, earlier_incident_id FROM suspected_double_bookings
    )
    WHERE a <> b
),
reached AS (
    SELECT one_end AS incident_id, one_end AS member FROM links
    UNION
    SELECT incident_id, other_end FROM reached JOIN links ON one_end = member
)
SELECT
    reached.incident_id,
    min(member) AS event_id,
    count(*) AS event_size,
    sum(financial_impact_eur) AS booked_impact_eur,
    max(financial_impact_eur) AS largest_impact_eur
FROM reached
LEFT JOIN booked_incidents AS booked ON booked.incident_id = member
GROUP BY ALL
