SELECT
    classifier, risk_category,
    count(*) FILTER (label = risk_category) AS labeled,
    count(*) FILTER (prediction = risk_category) AS predicted,
    count(*) FILTER (label = prediction) AS correct,
    correct / nullif(predicted, 0) AS precision_rate,
    correct / nullif(labeled, 0) AS recall_rate
FROM (
    SELECT *, unnest(list_distinct([label, prediction])) AS risk_category
    FROM (
        SELECT 'rules' AS classifier, report_id, risk_category AS prediction FROM classify_by_rules
        UNION ALL
        SELECT 'model', report_id, coalesce(risk_category, 'Unknown')
        FROM classify_with_fallback
        WHERE mode = 'live'
    )
    JOIN category_labels USING (report_id)
)
GROUP BY classifier, risk_category
