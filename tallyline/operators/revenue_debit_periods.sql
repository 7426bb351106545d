-- Revenue and debit totals over all history and two periods.
-- After: analysis_steps
SELECT email, request_id, CAST(rev_t AS DOUBLE) / 100 AS revenue_total_credit, CAST(rev_t AS DOUBLE) / 100 AS revenue_total,
    CAST(rev_90 AS DOUBLE) / 100 AS revenue_recent_90d, CAST(rev_180 AS DOUBLE) / 100 AS revenue_91_to_180d, CAST(deb_t AS DOUBLE) / 100 AS debits_total,
    CAST(deb_90 AS DOUBLE) / 100 AS debits_recent_90d, CAST(deb_180 AS DOUBLE) / 100 AS debits_91_to_180d
FROM periods
