SELECT
    report_id, mention_no, mention,
    CASE WHEN regexp_full_match(number, '([,.]*[0-9]){1,15}') THEN TRY_CAST(
        replace(translate(regexp_replace(number, '[,.](\d\d?)$', ';\1'), ',.', ''), ';', '.')
        AS DOUBLE
    ) END AS amount_eur
FROM (
    SELECT *, rtrim(regexp_extract(mention, '[\p{Nd},.]+'), ',.') AS number
    FROM (
        SELECT
            report_id,
            generate_subscripts(euro_mentions, 1)::INTEGER AS mention_no,
            unnest(euro_mentions) AS mention
        FROM extract_key_entities
    )
)
