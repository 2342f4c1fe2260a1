SELECT report_id, arg_max(risk_category, (labeled_at, label_id)) AS label
FROM analyst_labels
WHERE risk_category IS NOT NULL
GROUP BY ALL
