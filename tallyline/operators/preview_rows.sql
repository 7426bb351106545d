-- The ten metrics rows with the highest total revenue.
-- After: analysis_steps
SELECT * FROM metrics ORDER BY revenue_total DESC, email, request_id LIMIT 10
