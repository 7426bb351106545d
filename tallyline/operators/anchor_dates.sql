-- Latest statement day per login.
-- After: analysis_steps
SELECT login_id, CAST(max(day) AS TIMESTAMP) AS most_recent_statement_date, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM typed GROUP BY login_id
