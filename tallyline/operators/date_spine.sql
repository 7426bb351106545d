-- 365 days per application ending on its anchor.
-- After: analysis_steps
SELECT email, request_id, date FROM spine
