WITH lives AS (
    SELECT
        business_unit,
        date_occurred AS opened_on,
        CASE WHEN status = 'Closed'
            THEN date_occurred + ceil(least(greatest(resolution_days, 0), 4000000))::INTEGER
        END AS closed_on,
        unnest(generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH)) AS first_day
    FROM register_etl
)
SELECT
    business_unit,
    strftime(first_day, '%Y-%m') AS month,
    count(*) FILTER (opened_on BETWEEN first_day AND last_day(first_day)) AS opened,
    count(*) FILTER (closed_on BETWEEN first_day AND last_day(first_day)) AS closed,
    count(*) FILTER (
        opened_on <= last_day(first_day) AND (closed_on IS NULL OR closed_on > last_day(first_day))
    ) AS open_at_end
FROM lives
GROUP BY ALL
