-- Twice total revenue, and the larger of it and the latest balance.
-- After: analysis_steps
SELECT email, request_id, estimated_annual_revenue, smart_revenue FROM metrics
