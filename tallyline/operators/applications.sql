-- Distinct exact applications of silver.
-- After: analysis_steps
SELECT DISTINCT email, request_id FROM silver
