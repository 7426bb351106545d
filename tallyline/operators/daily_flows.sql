-- Revenue and debits per application day.
-- After: analysis_steps
SELECT email, request_id, day AS date, CAST(rev AS DOUBLE) / 100 AS daily_revenue, CAST(deb AS DOUBLE) / 100 AS daily_debits FROM days
