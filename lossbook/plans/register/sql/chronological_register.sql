SELECT * FROM register_etl ORDER BY date_occurred, incident_id NULLS LAST
