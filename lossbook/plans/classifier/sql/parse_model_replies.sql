WITH parsed AS (
    SELECT DISTINCT
        *,
        regexp_extract(reply_text, '(?s)\{.*\}') AS span,
        -- Outside strings, DuckDB would let trailing commas, NaN and Infinity pass.
        CASE WHEN NOT regexp_matches(
            regexp_replace(span, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN TRY_CAST(span AS JSON) END AS reply
    FROM model_replies
),
judged AS (
    SELECT
        *,
        (reply -> 'estimated_financial_impact_eur')::VARCHAR AS as_json,
        reply ->> 'estimated_financial_impact_eur' AS as_text,
        CASE
            WHEN as_json IS NULL OR as_json IN ('null', 'false', '""', '[]', '{}') THEN 0
            WHEN as_json = 'true' THEN 1
            WHEN regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(as_text AS DOUBLE)) THEN TRY_CAST(as_text AS DOUBLE)
        END AS estimate,
        CASE
            WHEN call_error IS NOT NULL OR reply_text IS NULL THEN 'call_failed'
            WHEN reply IS NULL THEN 'bad_json'
            WHEN estimate IS NULL THEN 'bad_impact'
            ELSE 'ok'
        END AS outcome
    FROM parsed
)
SELECT reply_id, report_id, outcome, fields.* EXCLUDE (reply_id)
FROM judged
LEFT JOIN (
    SELECT
        reply_id,
        if(json_exists(reply, 'risk_category'), reply ->> 'risk_category', 'Unknown')
            AS risk_category,
        if(json_exists(reply, 'severity'), reply ->> 'severity', 'Unknown') AS severity,
        estimate AS estimated_financial_impact_eur,
        if(json_exists(reply, 'recommended_action'), reply ->> 'recommended_action', '')
            AS recommended_action,
        CASE WHEN coalesce(json_type(reply, 'key_entities'), 'ARRAY') = 'ARRAY'
            THEN json_extract_string(reply, '$.key_entities[*]')
        END AS key_entities,
        if(json_exists(reply, 'rationale'), reply ->> 'rationale', '') AS rationale
    FROM judged
    WHERE outcome = 'ok'
) AS fields USING (reply_id)
