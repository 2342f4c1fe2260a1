SELECT
    report.report_id,
    arg_min(reply_id, (replied_at, reply_id)) AS reply_id,
    min(epoch_us(replied_at) - epoch_us(received_at)) // 1000000 AS wait_seconds,
    count(reply_id) = 0 AS timed_out
FROM distinct_reports AS report
LEFT JOIN model_replies AS reply
    ON reply.report_id = report.report_id
    AND call_error IS NULL
    AND reply_text IS NOT NULL
    AND replied_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
GROUP BY ALL
