WITH uses AS (
    SELECT DISTINCT
        report_id, label, unnest(regexp_extract_all(lower(incident_text), '\pL{4,}')) AS word
    FROM rule_records
    JOIN category_labels USING (report_id)
    WHERE rule_no = 0
)
SELECT *, (row_number() OVER (
    PARTITION BY risk_category ORDER BY report_count DESC, word
))::INTEGER AS keyword_rank
FROM (
    SELECT
        label AS risk_category, word,
        count(*) AS report_count,
        count(*) / sum(count(*)) OVER (PARTITION BY word) AS precision_rate
    FROM uses
    GROUP BY label, word
)
WHERE report_count >= 5 AND precision_rate >= 0.75
QUALIFY keyword_rank <= 20
