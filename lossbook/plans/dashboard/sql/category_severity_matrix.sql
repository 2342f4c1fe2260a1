SELECT
    risk_category,
    count(*) FILTER (severity = 'Low') AS low_count,
    coalesce(sum(loss) FILTER (severity = 'Low'), 0)::DOUBLE AS low_impact_eur,
    count(*) FILTER (severity = 'Medium') AS medium_count,
    coalesce(sum(loss) FILTER (severity = 'Medium'), 0)::DOUBLE AS medium_impact_eur,
    count(*) FILTER (severity = 'High') AS high_count,
    coalesce(sum(loss) FILTER (severity = 'High'), 0)::DOUBLE AS high_impact_eur,
    count(*) FILTER (severity = 'Critical') AS critical_count,
    coalesce(sum(loss) FILTER (severity = 'Critical'), 0)::DOUBLE AS critical_impact_eur,
    count(*) AS total_count,
    coalesce(sum(loss), 0)::DOUBLE AS total_impact_eur
FROM (SELECT *, financial_impact_eur::DECIMAL(38, 2) AS loss FROM register_etl)
GROUP BY ALL
