SELECT
    provider,
    replied_at::DATE AS reply_date,
    count(*) AS calls,
    count(*) FILTER (outcome = 'call_failed') AS failed_calls,
    count(*) FILTER (outcome IN ('bad_json', 'bad_impact')) AS unusable_replies,
    count(*) FILTER (outcome = 'ok' AND category IS NULL) AS off_taxonomy,
    (failed_calls + unusable_replies) / calls AS fallback_rate,
    avg(latency_ms) AS avg_latency_ms
FROM (SELECT DISTINCT * FROM model_replies)
JOIN parse_model_replies USING (reply_id)
LEFT JOIN seven_categories ON category = risk_category
GROUP BY provider, reply_date
