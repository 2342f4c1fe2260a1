SELECT
    report_id,
    rules.risk_category AS rule_category,
    rules.severity AS rule_severity,
    model.risk_category AS model_category,
    model.severity AS model_severity,
    model.estimated_financial_impact_eur AS model_impact_eur,
    CASE
        WHEN (rule_severity IN ('High', 'Critical'))
            <> coalesce(model_severity IN ('High', 'Critical'), false)
            THEN if(rule_category = model_category, 'urgency', 'both')
        WHEN rule_category IS DISTINCT FROM model_category THEN 'category'
    END AS disagreement,
    row_number() OVER (ORDER BY model_impact_eur DESC, report_id) AS queue_position
FROM rule_records AS rules
JOIN classify_with_fallback AS model USING (report_id)
WHERE model.mode = 'live' AND disagreement IS NOT NULL
