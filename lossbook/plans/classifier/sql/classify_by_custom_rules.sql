SELECT
    report_id,
    min(rule_id) AS rule_id,
    coalesce(arg_min(risk_category, rule_id), 'Execution, Delivery & Process Management')
        AS risk_category,
    coalesce(arg_min(severity, rule_id), 'Low') AS severity,
    count(rule_id)::INTEGER AS matching_rules
FROM distinct_reports
LEFT JOIN triage_rules ON CASE
    WHEN phrase <> '' AND contains(lower(incident_text), lower(phrase)) THEN regexp_matches(
        lower(incident_text), '(^|[^\pL\pN_])' || regexp_escape(lower(phrase)) || '([^\pL\pN_]|$)'
    )
END
GROUP BY report_id
