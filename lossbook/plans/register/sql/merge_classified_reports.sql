SELECT
    incident_id, 'register' AS origin, date_occurred, date_reported, month, risk_category,
    severity, financial_impact_eur, status
FROM register_etl
UNION ALL
SELECT
    'RPT-' || report_id, 'classifier', coalesce(submitted_at, received_at)::DATE AS occurred,
    received_at::DATE, strftime(occurred, '%Y-%m'), risk_category,
    severity, estimated_financial_impact_eur, 'Open'
FROM distinct_reports
JOIN classify_with_fallback USING (report_id)
WHERE incident_id IS NULL
    AND NOT EXISTS (FROM register_etl AS fact WHERE fact.incident_id = 'RPT-' || report_id)
