SELECT
    incident_id,
    lag(incident_id) OVER alike AS earlier_incident_id,
    (date_occurred - lag(date_occurred) OVER alike)::INTEGER AS days_apart,
    financial_impact_eur,
    source_system = lag(source_system) OVER alike AS same_source
FROM booked_incidents
WHERE financial_impact_eur > 0
    AND date_occurred IS NOT NULL AND region IS NOT NULL AND sub_category IS NOT NULL
WINDOW alike AS (
    PARTITION BY sub_category, region, financial_impact_eur ORDER BY date_occurred, incident_id
)
QUALIFY days_apart <= 3
