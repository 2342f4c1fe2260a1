-- The files that hold one JSON array of strings. DuckDB would let a trailing comma pass.
SELECT batch_id, json_extract_string(parsed, '$[*]') AS texts
FROM (SELECT *, TRY_CAST(content AS JSON) AS parsed FROM report_batches)
WHERE json_type(parsed) = 'ARRAY'
    AND list_has_all(['VARCHAR'], json_type(parsed, '$[*]'))
    AND NOT regexp_matches(content, ',\s*\]\s*$')
