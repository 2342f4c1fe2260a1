WITH answers AS (
    SELECT * FROM parse_model_replies
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY report_id)
)
SELECT
    report_id, incident_text, answers.* EXCLUDE (reply_id, report_id, outcome),
    'live' AS mode, NULL AS fallback_reason
FROM distinct_reports
JOIN answers USING (report_id)
WHERE outcome = 'ok'
UNION ALL
SELECT
    report_id, incident_text, risk_category, severity, estimated_financial_impact_eur,
    recommended_action, key_entities, rationale, mode, coalesce(outcome, 'no_reply')
FROM rule_records
LEFT JOIN (SELECT report_id, outcome FROM answers) USING (report_id)
WHERE outcome IS DISTINCT FROM 'ok'
