-- Each distinct text, from the incident form or from a file, and whether each keyword rule matches.
-- DuckDB's \b and \w know only ASCII, so every other letter and digit is read as an underscore.
WITH texts AS (
    SELECT coalesce(incident_text, '') AS text FROM incident_reports
    UNION
    SELECT unnest(texts) FROM accepted_batches
)
SELECT text, [
    regexp_matches(plain, '\b(fraud|unauthorized|embezzl|misappropriat)\b.*\b'
        || '(employee|staff|insider)\b'),
    regexp_matches(plain, '\b(access|accessed|viewed)\b.*\b'
        || '(without\b.*\b(business reason|authorization|permission)'
        || '|personal[\pZ\t-\r\x{85}]+\w+)\b'),
    regexp_matches(plain, '\b(phishing|card fraud|external|hack(ed|er)?|stolen card|skimm)\b'),
    regexp_matches(plain, '\b(discriminat|harassment|workplace injury|safety incident)\b'),
    regexp_matches(plain, '\b(mis-?sold|mis-?selling|gdpr|data privacy|customer complaint'
        || '|suitability)\b'),
    regexp_matches(plain, '\b(fire|flood\w*|earthquake|vandal\w*|physical damage|branch damage'
        || '|damaged the)\b'),
    regexp_matches(plain, '\b(outage|system (down|unavailable)|network fail|server crash'
        || '|it disruption|failover|core banking system)\b'),
    regexp_matches(plain, '\b(double.?debit|duplicate payment|data entry|manual error|re-?keyed'
        || '|missed sla|settlement fail|batch job bug|processing error)\b')
] AS hits
FROM (SELECT text, regexp_replace(lower(text), '[^\PLa-z]|[^\PN0-9]', '_', 'g') AS plain FROM texts)
