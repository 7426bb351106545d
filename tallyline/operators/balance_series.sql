-- Filled daily balance per request, for charting.
-- After: analysis_steps
SELECT request_id, email, date, CAST(rev_c AS DOUBLE) / 100 AS revised_average_balance FROM daily
