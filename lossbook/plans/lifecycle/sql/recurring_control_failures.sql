WITH failures AS (
    SELECT *, date_occurred - lag(date_occurred) OVER (
        PARTITION BY region, business_unit, sub_category ORDER BY date_occurred
    ) AS gap
    FROM register_etl
    WHERE control_failure
        AND region IS NOT NULL AND business_unit IS NOT NULL AND sub_category IS NOT NULL
),
spells AS (
    SELECT *, max(date_occurred) FILTER (gap IS NULL OR gap > 30) OVER (
        PARTITION BY region, business_unit, sub_category ORDER BY date_occurred
    ) AS first_date
    FROM failures
)
SELECT
    region, business_unit, sub_category, first_date,
    max(date_occurred) AS last_date,
    count(*) AS incident_count,
    count(*) FILTER (status IS DISTINCT FROM 'Closed') AS still_open,
    coalesce(sum(financial_impact_eur::DECIMAL(38, 2)), 0)::DOUBLE AS total_impact_eur
FROM spells
GROUP BY ALL
HAVING count(*) >= 2
