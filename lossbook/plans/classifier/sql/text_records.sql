-- What the rules make of each distinct text.
WITH found AS (
    SELECT
        text, hits,
        [word FOR word IN regexp_extract_all(text, '[\pL\pN_]+')
            IF regexp_full_match(word, '[A-Z][a-zA-Z]{2,}')][:5] AS capitalized_terms,
        regexp_extract_all(text, '(?:EUR|€)[\pZ\t-\r\x{85}]?[\p{Nd},.]+') AS euro_mentions,
        capitalized_terms || euro_mentions AS entities
    FROM rule_hits
)
SELECT
    text, hits, rule_no, capitalized_terms, euro_mentions, risk_category, severity,
    CASE severity
        WHEN 'Low' THEN 1000 WHEN 'Medium' THEN 15000 WHEN 'High' THEN 100000 ELSE 750000
    END::DOUBLE AS estimated_financial_impact_eur,
    format(
        'Escalate to the {} control owner for review within {}.',
        split_part(risk_category, ',', 1),
        CASE WHEN severity IN ('High', 'Critical') THEN '24 hours' ELSE '5 business days' END
    ) AS recommended_action,
    list_filter(entities, lambda entity, place: list_position(entities, entity) = place)[:5]
        AS key_entities,
    format('Keyword match against a ''{}'' pattern (mock mode — no LLM call made).', risk_category)
        AS rationale,
    'mock' AS mode
FROM found
JOIN built_in_rules ON rule_no = coalesce(list_position(hits, true), 0)
