SELECT
    calendar_date,
    strftime(calendar_date, '%Y-%m') AS month,
    strftime(calendar_date, '%YQ') || quarter(calendar_date) AS quarter,
    count(date_occurred) AS incident_count,
    coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE AS total_financial_impact_eur
FROM (
    SELECT unnest(generate_series(min(date_occurred), max(date_occurred), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM register_etl
)
LEFT JOIN register_etl ON date_occurred = calendar_date
GROUP BY calendar_date
