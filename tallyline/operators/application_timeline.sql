-- How far each application got, and how long its decision took.
WITH landed AS (
    SELECT coalesce(email, '') AS email, coalesce(request_id, '') AS request_id, min(loaded_at) AS first_landed_at, max(loaded_at) AS last_landed_at,
        min(CASE WHEN regexp_full_match(trim(request_date_time), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(trim(request_date_time) AS TIMESTAMP) END) AS requested_at
    FROM bronze_transactions GROUP BY ALL
),
applications AS (
    SELECT email, request_id FROM landed UNION SELECT email, request_id FROM application_status
),
answers AS (
    SELECT entity_id, count(DISTINCT response_id) FILTER (WHERE http_status = 202) AS polls,
        arg_max({'http_status': http_status, 'received_at': received_at, 'body': body}, (received_at, response_id)) FILTER (WHERE http_status <> 202) AS final
    FROM decision_responses GROUP BY entity_id
)
SELECT email, request_id, requested_at, CAST(first_landed_at AS TIMESTAMP) AS first_landed_at, CAST(last_landed_at AS TIMESTAMP) AS last_landed_at,
    s.status AS ledger_status, coalesce(polls, 0) AS polls, CAST(final.received_at AS TIMESTAMP) AS decided_at,
    date_diff('microsecond', requested_at, CAST(final.received_at AS TIMESTAMP)) / 3.6e9 AS hours_to_decision,
    CASE WHEN entity_id IS NOT NULL AND final IS NULL THEN 'waiting'
        WHEN json_valid(final.body) AND json_type(CASE WHEN json_valid(final.body) THEN final.body END, '$.data') = 'OBJECT' THEN 'decided'
        WHEN final IS NOT NULL THEN 'failed' WHEN first_landed_at IS NOT NULL THEN 'landed' ELSE 'registered' END AS stage
FROM applications LEFT JOIN landed USING (email, request_id) LEFT JOIN (SELECT DISTINCT * FROM application_status) AS s USING (email, request_id)
    LEFT JOIN answers ON entity_id = request_id
