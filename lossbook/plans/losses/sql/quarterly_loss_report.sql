SELECT
    quarter, business_unit, risk_category,
    count(*) AS incident_count,
    coalesce(sum(loss), 0)::DOUBLE AS total_impact_eur,
    max(financial_impact_eur) AS largest_impact_eur,
    coalesce(sum(sum(loss)) OVER (
        PARTITION BY business_unit, risk_category
        ORDER BY date_trunc('quarter', min(date_occurred))
        RANGE INTERVAL 9 MONTH PRECEDING
    ), 0)::DOUBLE AS trailing_year_impact_eur
FROM (SELECT *, financial_impact_eur::DECIMAL(38, 2) AS loss FROM register_etl)
GROUP BY quarter, business_unit, risk_category
