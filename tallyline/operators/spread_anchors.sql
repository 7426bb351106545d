-- Application anchor and cutoffs on every spine day.
-- After: analysis_steps
SELECT email, request_id, date,
    CAST(a AS TIMESTAMP) AS most_recent_statement_date,
    CAST(a - 30 AS DATE) AS most_recent_statement_date_minus_30d,
    CAST(a - 60 AS DATE) AS most_recent_statement_date_minus_60d,
    CAST(a - 90 AS DATE) AS most_recent_statement_date_minus_90d,
    CAST(a - 180 AS DATE) AS most_recent_statement_date_minus_180d,
    CAST(a - 365 AS DATE) AS most_recent_statement_date_minus_365d
FROM spine
