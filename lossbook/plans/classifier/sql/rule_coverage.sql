SELECT
    rule.rule_no,
    count(report_id) AS matched,
    count(*) FILTER (report.rule_no = rule.rule_no) AS decided,
    count(*) FILTER (report.rule_no < rule.rule_no AND report.risk_category <> rule.risk_category)
        AS overridden
FROM built_in_rules AS rule
LEFT JOIN rule_records AS report ON hits[rule.rule_no] OR report.rule_no = rule.rule_no
GROUP BY ALL
