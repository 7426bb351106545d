-- Revenue pooled by day-of-year number, on revenue days.
-- After: analysis_steps
SELECT email, request_id, date, CAST(daily_c AS DOUBLE) / 100 AS daily_revenue FROM daily WHERE daily_c IS NOT NULL
