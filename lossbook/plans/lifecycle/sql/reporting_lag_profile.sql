SELECT
    region, reported_by_role, incident_count, negative_lags,
    list_avg(lags) AS avg_lag_days,
    lags[(len(lags) + 1) // 2] AS median_lag_days,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_days,
    lags[-1] AS max_lag_days
FROM (
    SELECT
        region, reported_by_role,
        count(*) AS incident_count,
        count(*) FILTER (reporting_lag_days < 0) AS negative_lags,
        list_sort(list(reporting_lag_days) FILTER (reporting_lag_days >= 0)) AS lags
    FROM register_etl
    GROUP BY ALL
)
