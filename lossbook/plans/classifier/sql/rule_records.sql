-- Each report of the incident form with what the rules make of it.
SELECT * FROM distinct_reports JOIN text_records ON text = coalesce(incident_text, '')
