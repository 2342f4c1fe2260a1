WITH votes AS (
    SELECT report_id, analyst_id, arg_max(risk_category, (labeled_at, label_id)) AS vote
    FROM analyst_labels
    WHERE risk_category IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        a.analyst_id AS analyst_a,
        b.analyst_id AS analyst_b,
        count(*) AS shared_reports,
        avg((a.vote = b.vote)::INTEGER) AS agreement,
        histogram(a.vote) AS by_a,
        histogram(b.vote) AS by_b
    FROM votes AS a
    JOIN votes AS b ON a.report_id = b.report_id AND a.analyst_id < b.analyst_id
    GROUP BY ALL
)
SELECT
    * EXCLUDE (by_a, by_b, by_chance),
    (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM (
    SELECT *, list_sum([by_a[vote] * coalesce(by_b[vote], 0) FOR vote IN map_keys(by_a)])
        / (shared_reports * shared_reports) AS by_chance
    FROM pairs
)
