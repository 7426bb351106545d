-- Balance of each application's latest row.
-- After: analysis_steps
SELECT email, request_id, CAST(latest_c AS DOUBLE) / 100 AS most_recent_balance_across_bank_accounts FROM latest
