-- The rows that have a valid date, each with its peers' median and whether it stands for its id.
SELECT
    *,
    (quantile_disc(financial_impact_eur, 0.5) OVER peers
        - quantile_disc(-financial_impact_eur, 0.5) OVER peers) / 2 AS median_impact_eur,
    keep_order = min(keep_order) OVER (PARTITION BY source, incident_id) AS is_kept
FROM typed_rows
WHERE date_occurred IS NOT NULL
WINDOW peers AS (PARTITION BY source, risk_category, severity)
