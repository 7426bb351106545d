-- Mean of the distinct (week number, week total) pairs.
-- After: analysis_steps
SELECT p.email, p.request_id, CAST(CASE WHEN awr.n > 0 THEN sign(CAST(awr.s AS BIGINT)) * ((2 * abs(CAST(awr.s AS BIGINT)) + awr.n) // (2 * awr.n)) END AS DOUBLE) / 100 AS average_weekly_revenue FROM periods p LEFT JOIN awr USING (email, request_id)
