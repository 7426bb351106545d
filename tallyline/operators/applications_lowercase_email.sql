-- Applications keyed by lower-cased trimmed email.
-- After: analysis_steps
SELECT le AS email, request_id, CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT raw) AS BIGINT) AS email_variants
FROM (SELECT lower(trim(email)) AS le, email AS raw, request_id FROM silver) GROUP BY le, request_id
