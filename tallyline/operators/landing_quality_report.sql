-- What each landing batch brought.
WITH stored AS (
    SELECT * FROM (
-- After: silver_rows
    )
),
bad AS (
    SELECT batch_id, count(*) AS n FROM (
-- After: quarantined_rows
    ) GROUP BY batch_id
),
counts AS (
    SELECT batch_id, count(*) AS rows_stored,
        count(*) FILTER (WHERE trim(request_id) = '') AS blank_request_ids,
        count(*) FILTER (WHERE (trim(withdrawals) <> '' AND TRY_CAST(replace(trim(withdrawals), ',', '') AS DOUBLE) IS NULL)
            OR (trim(deposits) <> '' AND TRY_CAST(replace(trim(deposits), ',', '') AS DOUBLE) IS NULL)
            OR (trim(balance) <> '' AND TRY_CAST(replace(trim(balance), ',', '') AS DOUBLE) IS NULL)) AS unreadable_amounts
    FROM stored GROUP BY batch_id
),
firsts AS (
    SELECT batch_id, count(*) AS n
    FROM (SELECT min(batch_id) AS batch_id FROM bronze_transactions GROUP BY coalesce(email, ''), coalesce(request_id, ''))
    GROUP BY batch_id
),
landed AS (
    SELECT batch_id, CAST(max(loaded_at) AS TIMESTAMP) AS landed_at, count(*) AS rows_landed FROM bronze_transactions GROUP BY batch_id
)
SELECT batch_id, landed_at, epoch(landed_at - lag(landed_at) OVER (ORDER BY batch_id)) / 3600 AS hours_since_previous, rows_landed,
    coalesce(rows_stored, 0) AS rows_stored, rows_landed - coalesce(rows_stored, 0) AS rows_already_known, coalesce(bad.n, 0) AS bad_dates,
    coalesce(blank_request_ids, 0) AS blank_request_ids, coalesce(unreadable_amounts, 0) AS unreadable_amounts, coalesce(firsts.n, 0) AS new_applications
FROM landed LEFT JOIN counts USING (batch_id) LEFT JOIN bad USING (batch_id) LEFT JOIN firsts USING (batch_id)
