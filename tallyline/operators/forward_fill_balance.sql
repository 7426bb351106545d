-- Daily mean balance carried forward over the spine.
-- After: analysis_steps
SELECT email, request_id, date, CAST(rev_c AS DOUBLE) / 100 AS revised_average_balance FROM daily
