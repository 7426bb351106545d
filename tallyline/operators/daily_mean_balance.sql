-- Mean non-NULL balance per application day.
-- After: analysis_steps
SELECT email, request_id, day AS date, CASE WHEN bn > 0 THEN CAST(bs AS DOUBLE) / CAST(bn * 100 AS DOUBLE) END AS average_balance FROM days
