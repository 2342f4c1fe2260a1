SELECT entity, count(*) AS report_count
FROM (SELECT unnest(key_entities) AS entity FROM extract_key_entities)
GROUP BY entity
HAVING count(*) * 200 >= (SELECT count(*) FROM distinct_reports)
