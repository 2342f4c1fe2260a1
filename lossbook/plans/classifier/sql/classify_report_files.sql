SELECT
    batch_id, report_no, text AS incident_text, risk_category, severity,
    estimated_financial_impact_eur, recommended_action, key_entities, rationale, mode
FROM (
    SELECT batch_id, generate_subscripts(texts, 1)::INTEGER AS report_no, unnest(texts) AS text
    FROM accepted_batches
)
JOIN text_records USING (text)
