-- Fact rows, for the register export and for the delivered files.
SELECT
    source, incident_id, date_occurred,
    coalesce(date_reported, date_occurred) AS date_reported,
    business_unit, region, risk_category, sub_category, description, severity,
    round_even(coalesce(financial_impact_eur, median_impact_eur) * 100, 0) / 100
        AS financial_impact_eur,
    status, resolution_days, reported_by_role, control_failure,
    list_position(['Low', 'Medium', 'High', 'Critical'], severity) AS severity_score,
    coalesce(date_reported - date_occurred, 0)::INTEGER AS reporting_lag_days,
    strftime(date_occurred, '%Y-%m') AS month,
    strftime(date_occurred, '%YQ') || quarter(date_occurred) AS quarter,
    CASE WHEN status = 'Closed' THEN resolution_days ELSE DATE '2026-09-01' - date_occurred END
        AS age_days,
    CASE
        WHEN age_days IS NULL OR age_days > -1 AND age_days <= 7 THEN '0-7 days'
        WHEN age_days > 7 AND age_days <= 30 THEN '8-30 days'
        WHEN age_days > 30 AND age_days <= 90 THEN '31-90 days'
        WHEN age_days > 90 AND age_days <= 10000 THEN '90+ days'
    END AS aging_bucket
FROM dated_rows
WHERE is_kept
