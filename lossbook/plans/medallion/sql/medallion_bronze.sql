SELECT * FROM landed_incidents
