SELECT report_id, rule_no, risk_category, severity FROM rule_records
