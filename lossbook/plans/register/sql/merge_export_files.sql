SELECT
    * EXCLUDE (source),
    CASE
        WHEN source = 'register' THEN 'untouched'
        WHEN count(*) OVER (PARTITION BY incident_id) = 2 THEN 'replaced'
        ELSE 'inserted'
    END AS merge_action
FROM clean_rows
QUALIFY source = 'files' OR count(*) OVER (PARTITION BY incident_id) = 1
