SELECT
    ingest_seq, column_name,
    value AS raw_value,
    format.name AS matched_format,
    TRY_CAST(regexp_replace(stripped, format.shape, format.as_iso) AS DATE) AS recovered_date
FROM (
    SELECT * FROM export_cells WHERE column_name LIKE 'date%' AND NOT is_date AND value IS NOT NULL
)
LEFT JOIN (
    VALUES
        ('yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
        ('dd.MM.yyyy', '(\d\d)\.(\d\d)\.(\d{4})', '\3-\2-\1'),
        ('dd/MM/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1'),
        ('yyyy/MM/dd', '(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
        ('yyyyMMdd', '(\d{4})(\d\d)(\d\d)', '\1-\2-\3')
) AS format(name, shape, as_iso)
    ON regexp_full_match(stripped, format.shape)
    AND year(TRY_CAST(regexp_replace(stripped, format.shape, format.as_iso) AS DATE)) >= 1
