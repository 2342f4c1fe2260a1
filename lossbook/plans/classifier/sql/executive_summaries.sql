-- The summary of each accepted file and, under the null batch, of the incident form's reports.
WITH records AS (
    SELECT *, count(report_no) OVER (PARTITION BY batch_id, risk_category) AS category_size
    FROM (
        SELECT * FROM classify_report_files
        UNION ALL BY NAME
        SELECT *, report_id AS report_no FROM classify_with_fallback
    )
)
SELECT
    batches.batch_id,
    count(report_no) AS report_count,
    coalesce(first(risk_category ORDER BY category_size DESC, report_no), 'n/a') AS top_category,
    coalesce(max(category_size), 0) AS top_category_count,
    count(*) FILTER (severity IN ('High', 'Critical')) AS high_critical_count,
    coalesce(sum(estimated_financial_impact_eur), 0) AS total_exposure_eur,
    concat_ws(
        chr(10),
        format('Processed {} incident report(s).', report_count),
        format('Most common risk category: {} ({} incident(s)).', top_category, top_category_count),
        format(
            '{} of {} flagged High/Critical severity — recommend prioritized review.',
            high_critical_count, report_count
        ),
        format(
            'Estimated total financial exposure across the batch: EUR {:,}.',
            round_even(total_exposure_eur, 0)::BIGINT
        )
    ) AS summary
FROM (SELECT batch_id FROM accepted_batches UNION ALL SELECT NULL) AS batches
LEFT JOIN records ON records.batch_id IS NOT DISTINCT FROM batches.batch_id
GROUP BY batches.batch_id
