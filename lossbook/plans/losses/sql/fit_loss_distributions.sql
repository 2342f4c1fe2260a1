SELECT
    risk_category, severity,
    count(*) AS incident_count,
    mu, sigma,
    exp(mu + sigma * sigma / 2) AS expected_impact_eur,
    exp(mu + 2.326348 * sigma) AS fitted_p99_eur,
    count(*) FILTER (financial_impact_eur > exp(mu + 2.326348 * sigma)) AS beyond_p99
FROM booked_incidents
JOIN (
    SELECT
        risk_category, severity,
        avg(ln(financial_impact_eur)) AS mu,
        stddev_pop(ln(financial_impact_eur)) AS sigma
    FROM booked_incidents
    WHERE financial_impact_eur > 0
    GROUP BY ALL
    HAVING count(DISTINCT financial_impact_eur) >= 2
) USING (risk_category, severity)
WHERE financial_impact_eur > 0
GROUP BY risk_category, severity, mu, sigma
