SELECT
    business_unit, aging_bucket,
    count(*) AS open_incidents,
    count(*) FILTER (control_failure) AS control_failures,
    coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE AS open_impact_eur,
    max(age_days) AS oldest_age_days,
    count(*) / sum(count(*)) OVER (PARTITION BY business_unit) AS share_of_unit
FROM register_etl
WHERE status IS DISTINCT FROM 'Closed'
GROUP BY business_unit, aging_bucket
