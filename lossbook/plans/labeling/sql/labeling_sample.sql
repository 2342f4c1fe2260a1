SELECT *, stratum_size / count(*) OVER (PARTITION BY rule_no) AS sample_weight
FROM (
    SELECT report_id, rule_no, count(*) OVER (PARTITION BY rule_no) AS stratum_size
    FROM classify_by_rules
    ANTI JOIN analyst_labels USING (report_id)
    QUALIFY row_number() OVER (PARTITION BY rule_no ORDER BY sha256(report_id::VARCHAR)) <= 50
)
