-- Revenue pooled by ISO week number, on revenue days.
-- After: analysis_steps
SELECT email, request_id, date, CAST(weekly_c AS DOUBLE) / 100 AS weekly_revenue FROM daily WHERE weekly_c IS NOT NULL
