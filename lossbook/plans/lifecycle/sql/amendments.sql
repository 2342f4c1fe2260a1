SELECT DISTINCT * FROM incident_updates WHERE change_type = 'amend'
