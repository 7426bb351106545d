-- Credit metrics that the newest landing batch changed.
WITH landed AS (SELECT * FROM bronze_transactions),
newest AS (SELECT max(batch_id) AS batch FROM landed),
new_state AS (SELECT * FROM (
-- After: credit_metrics
)),
old_state AS (
    WITH bronze_transactions AS (SELECT * FROM landed WHERE batch_id < (SELECT batch FROM newest))
    SELECT * FROM (
-- After: credit_metrics
    )
),
new_values AS (UNPIVOT (SELECT email, request_id, CAST(COLUMNS(* EXCLUDE (email, request_id)) AS DOUBLE) FROM new_state)
    ON COLUMNS(* EXCLUDE (email, request_id)) INTO NAME metric VALUE value),
old_values AS (UNPIVOT (SELECT email, request_id, CAST(COLUMNS(* EXCLUDE (email, request_id)) AS DOUBLE) FROM old_state)
    ON COLUMNS(* EXCLUDE (email, request_id)) INTO NAME metric VALUE value)
SELECT email, request_id, metric, o.value AS old_value, n.value AS new_value,
    NOT EXISTS (SELECT 1 FROM old_state s WHERE s.email = coalesce(n.email, o.email) AND s.request_id = coalesce(n.request_id, o.request_id)) AS new_application
FROM new_values n FULL JOIN old_values o USING (email, request_id, metric)
WHERE n.value IS DISTINCT FROM o.value
