SELECT
    incident_id, landing_seq, date_occurred, business_unit, region, risk_category, severity,
    financial_impact_eur, severity_score, month
FROM first_landings
