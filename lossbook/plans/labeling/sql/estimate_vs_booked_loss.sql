SELECT
    mode, record.severity,
    count(*) AS incident_count,
    sum(estimated_financial_impact_eur) AS estimated_total_eur,
    sum(financial_impact_eur) AS booked_total_eur,
    avg(abs(estimated_financial_impact_eur - financial_impact_eur)) AS mean_abs_error_eur,
    count(*) FILTER (estimated_financial_impact_eur < financial_impact_eur) AS underestimated
FROM booked_incidents
JOIN (SELECT incident_id, min(report_id) AS report_id FROM incident_reports GROUP BY ALL)
    USING (incident_id)
JOIN classify_with_fallback AS record USING (report_id)
WHERE financial_impact_eur IS NOT NULL
GROUP BY ALL
