SELECT
    business_unit,
    year(date_occurred)::INTEGER AS loss_year,
    (row_number() OVER (
        PARTITION BY business_unit, loss_year ORDER BY financial_impact_eur DESC, incident_id
    ))::INTEGER AS loss_rank,
    incident_id, risk_category, financial_impact_eur
FROM booked_incidents
WHERE date_occurred IS NOT NULL AND financial_impact_eur IS NOT NULL
QUALIFY loss_rank <= 10
