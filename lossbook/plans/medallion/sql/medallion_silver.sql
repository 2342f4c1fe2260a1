-- This fills with the exact lower median. The job's sketch gives the same for groups of up to some
-- 5,000 losses; beyond that, its fills and the totals built on them may differ slightly.
SELECT
    incident_id, date_occurred, business_unit, region, risk_category, sub_category, severity,
    coalesce(financial_impact_eur, fill) AS financial_impact_eur,
    status, severity_score, month
FROM first_landings
LEFT JOIN (
    SELECT risk_category, severity, quantile_disc(financial_impact_eur, 0.5) AS fill
    FROM landed_incidents
    GROUP BY ALL
) USING (risk_category, severity)
