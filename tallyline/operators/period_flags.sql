-- Lookback membership per enriched row.
-- After: analysis_steps
SELECT email, request_id, login_id, CAST(day AS TIMESTAMP) AS date,
    day > anchor - 30 AS is_30d_period, day > anchor - 60 AS is_60d_period, day > anchor - 90 AS is_90d_period,
    day > anchor - 180 AS is_180d_period, day > anchor - 365 AS is_365d_period
FROM txn
