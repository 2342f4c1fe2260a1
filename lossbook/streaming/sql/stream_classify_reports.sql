SELECT
    report_id, received_at, risk_category, severity, estimated_financial_impact_eur,
    recommended_action, key_entities, rationale, mode
FROM rule_records
