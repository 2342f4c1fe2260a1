SELECT * EXCLUDE (cat_std, is_outlier_impact)
FROM impact_outlier_flags
WHERE is_outlier_impact
ORDER BY financial_impact_eur DESC, incident_id NULLS LAST
LIMIT 15
