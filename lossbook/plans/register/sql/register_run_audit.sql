SELECT
    count(*) AS rows_loaded,
    count(*) FILTER (date_occurred IS NULL) AS dropped_undated,
    (SELECT count(*) FROM dated_rows WHERE source = 'register' AND NOT is_kept)
        AS dropped_duplicate,
    (SELECT count(*) FROM register_etl) AS rows_kept,
    (SELECT coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE FROM register_etl)
        AS total_financial_impact_eur
FROM typed_rows
WHERE source = 'register'
