-- Total revenue and debits over the inclusive day span.
-- After: analysis_steps
SELECT email, request_id, CAST(adr_c AS DOUBLE) / 100 AS average_daily_revenue, CAST(ade_c AS DOUBLE) / 100 AS average_daily_expense FROM rounded
