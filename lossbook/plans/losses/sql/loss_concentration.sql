WITH ranked AS (
    SELECT
        risk_category,
        round(financial_impact_eur::VARCHAR::DECIMAL(30, 10), 2) AS loss,
        row_number() OVER largest_first AS place,
        sum(loss) OVER largest_first AS reached,
        count(*) OVER (PARTITION BY risk_category) AS incident_count,
        sum(loss) OVER (PARTITION BY risk_category) AS total
    FROM booked_incidents
    WHERE loss > 0
    WINDOW largest_first AS (PARTITION BY risk_category ORDER BY loss DESC, incident_id)
)
SELECT
    risk_category, incident_count,
    total::DOUBLE AS total_impact_eur,
    min(place) FILTER (reached * 2 >= total) AS incidents_for_half,
    min(place) FILTER (reached * 5 >= total * 4) AS incidents_for_80_pct,
    sum(loss) FILTER (place <= ceil(incident_count / 100)) / total AS top_1_pct_share
FROM ranked
GROUP BY risk_category, incident_count, total
