SELECT
    (SELECT count(*) FROM medallion_bronze) AS bronze_rows,
    (SELECT count(*) FROM medallion_silver) AS silver_rows,
    (SELECT count(*) FROM gold_monthly_risk_summary) AS gold_monthly_rows,
    (SELECT count(*) FROM gold_business_unit_summary) AS gold_business_unit_rows,
    (SELECT count(*) FROM impact_outlier_flags WHERE is_outlier_impact) AS outlier_rows
