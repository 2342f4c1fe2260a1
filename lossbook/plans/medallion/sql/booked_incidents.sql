SELECT * FROM first_landings WHERE incident_id IS NOT NULL
