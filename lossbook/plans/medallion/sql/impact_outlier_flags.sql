SELECT
    incident_id, risk_category, severity, financial_impact_eur, cat_mean, cat_std,
    sign(cat_std) * abs(financial_impact_eur - cat_mean) > 2 * cat_std AS is_outlier_impact
FROM medallion_silver
LEFT JOIN (
    SELECT
        risk_category,
        avg(financial_impact_eur) AS cat_mean,
        stddev_samp(financial_impact_eur) AS cat_std
    FROM medallion_silver
    GROUP BY ALL
) USING (risk_category)
