SELECT
    incident_id, fact.risk_category, sub_category,
    CASE
        WHEN NOT EXISTS (FROM risk_taxonomy AS known WHERE known.risk_category = fact.risk_category)
            THEN 'unknown_category'
        WHEN parent.risk_category IS NULL THEN 'unknown_sub_category'
        ELSE 'mismatch'
    END AS violation,
    parent.risk_category AS expected_category
FROM register_etl AS fact
LEFT JOIN risk_taxonomy AS parent USING (sub_category)
WHERE (parent.risk_category = fact.risk_category) IS NOT TRUE
